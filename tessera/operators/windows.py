"""Window operators: group maximum on every row, latest rows per key, top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def window_group_max(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Put the maximum of ``col`` within the row's key group on every row (null for a null key)."""
    w = Window.partitionBy(key)
    return df.withColumn(name, F.when(F.col(key).isNotNull(), F.max(col).over(w)))


def latest_per_key(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Keep every row tied at its key's latest ``ts``; null keys and times are dropped.

    Uses ``rank() == 1`` so Spark can apply a per-partition group limit before
    the shuffle.  When only an aggregate over the latest rows is needed,
    ``aggregates.mean_at_latest`` avoids holding a key's rows together at all.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk"))


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a total order), numbered 1..n.

    The filter on ``row_number`` lets Spark keep only ``n`` rows per group on
    each map task before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= n))


def sequence_within_group(df: DataFrame, group: str, order: Sequence[str], previous: Sequence[str] = (),
                          running_sum: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Per row: the ``previous`` columns of the preceding row of its group (by
    ``order``, a total order within the group) as ``prev_<c>``, and running
    sums of ``running_sum`` columns up to and including the row as ``cum_<c>``.

    ``lag`` or a running ``sum`` over ``Window.partitionBy(group)`` puts a whole
    group in one task.  Here rows are range-partitioned on (group, order), so a
    very large group spreads over many partitions; each (partition, group)
    block is sequenced locally and the block boundaries are stitched from a
    table with one row per block.  ``group`` must not be null.
    """
    order = list(order)
    nparts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = materialize(df.repartitionByRange(nparts, group, *order).withColumn("_sq_pid", F.spark_partition_id()))
    w = Window.partitionBy("_sq_pid", group).orderBy(*order)
    local = ranked.select(
        "*", F.row_number().over(w).alias("_sq_rn"),
        *[F.lag(c).over(w).alias(f"_sq_lag_{c}") for c in previous],
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_sq_loc_{c}") for c in running_sum])
    blocks = ranked.groupBy("_sq_pid", group).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_sq_v_{c}") for c in previous])).alias("_sq_last"),
        *[F.sum(c).alias(f"_sq_tot_{c}") for c in running_sum])
    wb = Window.partitionBy(group).orderBy("_sq_pid")
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select(
        F.col("_sq_pid").alias("_sq_bpid"), F.col(group).alias("_sq_bgroup"),
        F.lag("_sq_last").over(wb).alias("_sq_prev"),
        *[F.coalesce(F.sum(f"_sq_tot_{c}").over(earlier), F.lit(0)).alias(f"_sq_off_{c}") for c in running_sum])
    joined = local.join(stitched, (F.col("_sq_pid") == F.col("_sq_bpid")) & (F.col(group) == F.col("_sq_bgroup")))
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_sq_rn") == 1, F.col(f"_sq_prev._sq_v_{c}")).otherwise(F.col(f"_sq_lag_{c}"))
          .alias(f"prev_{c}") for c in previous],
        *[(F.col(f"_sq_loc_{c}") + F.col(f"_sq_off_{c}")).alias(f"cum_{c}") for c in running_sum],
        F.when(F.col("_sq_rn") == 1, F.col("_sq_prev").isNull()).otherwise(F.lit(False)).alias("is_first"))
    return out
