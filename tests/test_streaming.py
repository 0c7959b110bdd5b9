"""Streaming jobs: after the whole table has streamed, in several micro-batches,
the result equals the batch job; a restart adds nothing."""

from __future__ import annotations

import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import star
from tessera.plans.warehouse import StarSchema
from tessera.sources.position import POSITION
from tessera.sources.tables import read_table
from tessera.streaming import jobs
from tests.conftest import rows_of_spark

PARTS = 4


def _multiset(df, cols=None):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in rows_of_spark(df.select(*(cols or df.columns))))


@pytest.fixture(scope="module")
def split_source(spark, sf001):
    """The raw tables re-written as several part files each, in file order, one
    file per write so the stream sees them in that order."""
    folder = tempfile.mkdtemp(prefix="tessera-stream-src-")
    for t in ["order_payments", "order_reviews", "order_items", "market_orders"]:
        df = read_table(spark, sf001, t, position=True)
        n = df.count()
        for i in range(PARTS):
            lo, hi = n * i // PARTS, n * (i + 1) // PARTS
            (df.where((F.col(POSITION) >= lo) & (F.col(POSITION) < hi)).orderBy(POSITION).drop(POSITION)
             .coalesce(1).write.mode("append").parquet(f"{folder}/{t}.parquet"))
            time.sleep(0.05)
    return folder


def test_payment_totals_equal_batch(spark, sf001, split_source):
    got = jobs.stream_payment_totals(spark, sf001, split_source, files_per_batch=1)
    assert _multiset(got) == _multiset(star.payments_agg(spark, sf001))
    again = jobs.stream_payment_totals(spark, sf001, split_source, files_per_batch=1)
    assert _multiset(again) == _multiset(got)


def test_latest_review_scores_equal_batch(spark, sf001, split_source):
    got = jobs.stream_latest_review_scores(spark, sf001, split_source, files_per_batch=1)
    assert _multiset(got) == _multiset(star.latest_review_scores(spark, sf001))


def test_partial_review_sets_can_be_merged(spark):
    schema = "order_id string, t long, total double, n long"
    rows = [("a", 1, 5.0, 1), ("a", 2, 3.0, 1), ("a", 2, 0.0, 0), ("a", 2, 4.0, 1), ("b", 9, 0.0, 0), ("b", 7, 1.0, 1)]
    first, second = (jobs.latest_sets(spark.createDataFrame(part, schema)) for part in (rows[:3], rows[3:]))
    assert sorted(map(tuple, jobs.latest_sets(first.unionByName(second)).collect())) == [("a", 2, 7.0, 2), ("b", 9, 0.0, 0)]


def test_fact_equals_batch(spark, sf001, split_source):
    got = jobs.stream_fact_order_items(spark, sf001, split_source, files_per_batch=1)
    expected = StarSchema(spark, sf001).fact_order_items()
    assert _multiset(got, expected.columns) == _multiset(expected)
    again = jobs.stream_fact_order_items(spark, sf001, split_source, files_per_batch=1)
    assert again.count() == expected.count()


def test_daily_order_volume_equals_batch(spark, sf001, split_source):
    got = jobs.stream_daily_order_volume(spark, sf001, split_source, files_per_batch=1)
    o = read_table(spark, sf001, "market_orders")
    expected = o.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders"))
    assert _multiset(got) == _multiset(expected)


def test_order_snapshot_equals_last_rows(spark, sf001, split_source):
    got = jobs.stream_order_snapshot(spark, sf001, split_source, files_per_batch=1)
    from tessera.operators.dedup import keep_last
    from tessera.plans.warehouse import ORDER_COLUMNS
    expected = keep_last(read_table(spark, sf001, "market_orders", position=True), "order_id").select(*ORDER_COLUMNS)
    assert _multiset(got) == _multiset(expected)


def test_hourly_watermarked_counts_bounded_by_batch(spark, sf001, split_source):
    got = jobs.stream_hourly_orders_watermarked(spark, sf001, split_source, files_per_batch=1)
    o = read_table(spark, sf001, "market_orders")
    exact = Counter(r[0].replace(minute=0, second=0, microsecond=0)
                    for r in o.select("order_purchase_timestamp").collect() if r[0] is not None)
    rows = got.collect()
    assert rows
    for r in rows:
        assert 0 < r.n_orders <= exact[r.hour_start]
        assert (r.hour_end - r.hour_start).total_seconds() == 3600


def test_hourly_counts_of_one_batch_are_complete(spark, sf001):
    got = jobs.stream_hourly_orders_watermarked(spark, sf001)
    o = read_table(spark, sf001, "market_orders")
    exact = Counter(r[0].replace(minute=0, second=0, microsecond=0)
                    for r in o.select("order_purchase_timestamp").collect() if r[0] is not None)
    assert {r.hour_start: r.n_orders for r in got.collect()} == exact


def test_restart_continues_with_new_files(spark, sf001):
    """Stream half the files, stop, add the rest, run again: the result equals the
    batch job and nothing is counted twice."""
    folder = tempfile.mkdtemp(prefix="tessera-stream-grow-")
    df = read_table(spark, sf001, "order_payments", position=True)
    n = df.count()

    def add_part(i):
        lo, hi = n * i // PARTS, n * (i + 1) // PARTS
        (df.where((F.col(POSITION) >= lo) & (F.col(POSITION) < hi)).orderBy(POSITION).drop(POSITION)
         .coalesce(1).write.mode("append").parquet(f"{folder}/order_payments.parquet"))
        time.sleep(0.05)

    add_part(0)
    add_part(1)
    first = jobs.stream_payment_totals(spark, sf001, folder, files_per_batch=1)
    assert first.count() > 0
    add_part(2)
    add_part(3)
    final = jobs.stream_payment_totals(spark, sf001, folder, files_per_batch=1)
    assert _multiset(final) == _multiset(star.payments_agg(spark, sf001))


def test_restart_in_a_new_process_resumes(spark, sf001):
    """A second driver process with the same checkpoint folder resumes the stream."""
    import os
    import subprocess
    import sys
    folder = tempfile.mkdtemp(prefix="tessera-stream-proc-")
    checkpoints = tempfile.mkdtemp(prefix="tessera-stream-ckpt-")
    df = read_table(spark, sf001, "order_payments", position=True)
    n = df.count()

    def add_part(i):
        lo, hi = n * i // PARTS, n * (i + 1) // PARTS
        (df.where((F.col(POSITION) >= lo) & (F.col(POSITION) < hi)).orderBy(POSITION).drop(POSITION)
         .coalesce(1).write.mode("append").parquet(f"{folder}/order_payments.parquet"))
        time.sleep(0.05)

    script = (
        "import sys\n"
        "from tessera.session import get_session\n"
        "from tessera.streaming import jobs\n"
        f"s = get_session('local[2]', shuffle_partitions=2, extra_conf={{'spark.checkpoint.dir': {checkpoints!r}}})\n"
        f"print(jobs.stream_payment_totals(s, {sf001!r}, {folder!r}, files_per_batch=1).count())\n")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)

    def run():
        out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=600)
        assert out.returncode == 0, out.stderr[-2000:]

    add_part(0)
    add_part(1)
    run()
    add_part(2)
    add_part(3)
    run()
    from tessera.session import job_dir
    table = f"{checkpoints}/tessera/{job_dir(spark, 'stream_payment_totals', folder).split('/tessera/')[1]}/table"
    from tessera.sources.sinks import VersionedTable
    final = VersionedTable(spark, table).current().drop("v")
    assert _multiset(final, ["order_id", "total_payment_value", "payment_installments"]) == \
        _multiset(star.payments_agg(spark, sf001))
