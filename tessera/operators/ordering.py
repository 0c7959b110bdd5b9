"""Global row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def global_index(df: DataFrame, order: Sequence[str], name: str = "index",
                 partitions: int | None = None) -> DataFrame:
    """Add the 0-based rank of each row by ``order`` (which must be a total order).

    The rows are range-partitioned and sorted on the cluster; a row's index is
    its place in its sorted partition plus the row counts of all earlier
    partitions (a table with one row per partition).  ``row_number()`` over an
    unpartitioned window would instead pull every row into one task.
    """
    order = list(order)
    nparts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = materialize(df.repartitionByRange(nparts, *order).sortWithinPartitions(*order)
                         .withColumn("_gi_pid", F.spark_partition_id())
                         .withColumn("_gi_local", F.monotonically_increasing_id()
                                     - F.col("_gi_pid").cast("long") * F.lit(1 << 33)))
    per_part = ranked.groupBy("_gi_pid").agg(F.count(F.lit(1)).alias("_gi_n"),
                                             F.min("_gi_local").alias("_gi_first"))
    earlier = Window.orderBy("_gi_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_gi_pid", "_gi_first",
                              F.coalesce(F.sum("_gi_n").over(earlier), F.lit(0)).alias("_gi_offset"))
    # ``offsets`` has one row per partition (a count fixed above), so it is broadcast.
    return (ranked.join(F.broadcast(offsets), "_gi_pid")
            .withColumn(name, F.col("_gi_offset") + F.col("_gi_local") - F.col("_gi_first"))
            .drop("_gi_pid", "_gi_local", "_gi_first", "_gi_offset"))
