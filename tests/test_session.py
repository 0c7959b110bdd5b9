"""Where jobs write: one deterministic folder per job and input, under the
configured checkpoint folder."""

from __future__ import annotations

from tessera.session import job_dir, shared_dir


def test_job_dir_is_deterministic_and_under_the_checkpoint_folder(spark, sf01):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == root.rstrip("/")
    a = job_dir(spark, "fact_order_items", sf01)
    assert a == job_dir(spark, "fact_order_items", sf01 + "/")
    assert a.startswith(root.rstrip("/") + "/tessera/") and a.endswith("/fact_order_items")
    assert a != job_dir(spark, "fact_order_items", sf01 + "x")


def test_uri_inputs_are_not_rewritten_as_local_paths(spark):
    a = job_dir(spark, "x", "hdfs://namenode/raw")
    b = job_dir(spark, "x", "hdfs://namenode/raw/")
    assert a == b and "hdfs:" not in a


def test_command_line_runner_writes_and_never_overwrites(sf001):
    import os
    import subprocess
    import sys
    import tempfile
    out = os.path.join(tempfile.mkdtemp(prefix="tessera-cli-"), "payments")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    cmd = [sys.executable, "-m", "tessera", "star.payments_agg", sf001, out, "--master", "local[2]"]
    first = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)
    assert first.returncode == 0, first.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out))
    second = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)
    assert second.returncode != 0
