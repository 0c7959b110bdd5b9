"""Session construction and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins and
# partition counts at runtime (small sides become broadcasts only after their
# materialised size is measured, skewed partitions are split).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "tessera",
                shuffle_partitions: int | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs expect.

    ``master`` is only needed for local runs; on a cluster the launcher sets it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and streaming checkpoints.

    It is the configured ``spark.checkpoint.dir``, so every session of the
    same deployment finds earlier outputs and checkpoints there (Spark itself
    checkpoints into a per-session subfolder of it).  A directory set only with
    ``setCheckpointDir`` is used through its parent for the same reason.  Only
    when neither is configured, as in a local run, a fresh folder is made and
    registered as the checkpoint directory; on a cluster a missing setting is
    an error, as a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.getCheckpointDir():
        configured = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster "
                             "(job outputs and streaming checkpoints are kept there)")
        configured = tempfile.mkdtemp(prefix="tessera-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Deterministic output folder of ``job`` for the input at ``source``.

    The same job over the same input always lands in the same folder, so a
    rerun after a stop replaces its earlier output (or resumes its stream)
    instead of adding to it.
    """
    where = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(where.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tessera/{tag}/{job}"


def materialize(df):
    """Checkpoint ``df`` to the shared checkpoint folder and return the stored copy.

    Used where several branches of a plan must see the same partition ids and
    row numbers: the stored rows do not change if a task is recomputed after
    an executor loss, and the lineage is cut.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
