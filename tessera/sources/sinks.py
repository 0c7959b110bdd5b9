"""Writing result tables.

Every write replaces its target (whole table, or only the partitions being
written when ``partition_by`` is given and the session uses dynamic partition
overwrite), so rerunning a job after a stop gives the same output.  Jobs
return the table read back from storage, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A table rewritten as a new version per micro-batch: ``<path>/v=<n>``.

    Without a transactional table format, an upsert has to rewrite the table;
    writing each batch's result as a new version keyed by the batch id makes a
    replayed batch overwrite its own version with the same rows, so streaming
    restarts never double count.  The current table is the highest version.
    """

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path

    def latest_version(self, before: int | None = None) -> int | None:
        from pyspark.errors import AnalysisException
        from pyspark.sql import functions as F
        try:
            versions = self.spark.read.parquet(self.path).select("v")
        except AnalysisException:
            return None
        if before is not None:
            versions = versions.where(F.col("v") < before)
        return versions.agg(F.max("v")).first()[0]

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def current(self) -> DataFrame | None:
        v = self.latest_version()
        return None if v is None else self.read(v)

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
