"""Grouped aggregates, including exact order statistics computed without
holding a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import MONEY, MONEY_SUM
from tessera.session import materialize


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def money_sum(col: str | Column) -> Column:
    """Exact sum of two-decimal money values, returned as double (null if none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY)).cast(MONEY_SUM).cast("double")


def group_centroid(df: DataFrame, keys: Sequence[str], lat: str, lng: str) -> DataFrame:
    """Mean latitude and longitude per key; rows with any null key part are dropped."""
    keys = list(keys)
    return (df.na.drop(subset=keys).groupBy(*keys)
            .agg(F.avg(lat).alias(lat), F.avg(lng).alias(lng)))


def group_sum_max(df: DataFrame, key: str, sum_col: str, max_col: str,
                  sum_name: str, max_name: str) -> DataFrame:
    """Per non-null key: exact money sum of ``sum_col`` (0 when all are null) and max of ``max_col``."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.coalesce(money_sum(sum_col), F.lit(0.0)).alias(sum_name),
                 F.max(max_col).alias(max_name)))


def group_mean(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Mean of ``col`` per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(col).alias(name))


def mean_at_latest(df: DataFrame, key: str, ts: str, value: str, name: str) -> DataFrame:
    """Per key, the mean of ``value`` over all rows tied at the key's latest ``ts``.

    Rows with a null key or a null ``ts`` are ignored; a key whose values at the
    latest time are all null gets null.  Computed as two mergeable aggregates
    (per key and time, then the latest time per key), both pre-aggregated on
    the map side, so one key with very many rows never sits whole in one task.
    """
    per_time = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
                .groupBy(key, ts)
                .agg(F.sum(value).alias("_s"), F.count(value).alias("_n")))
    latest = per_time.groupBy(key).agg(F.max(F.struct(ts, "_s", "_n")).alias("_l"))
    return latest.select(
        key, (F.col("_l._s") / F.when(F.col("_l._n") > 0, F.col("_l._n"))).cast("double").alias(name))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), names: Sequence[str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics.

    For each group with ``n`` non-null values and each ``p``, the result is the
    value at 0-based rank ``p*(n-1)``, interpolated between the two neighbouring
    ranks.  Output: the group columns, ``n`` and one column per probability.

    Equal values are counted first, so a value that most rows have is one row from
    then on.  The distinct values are range-partitioned across the cluster; a
    value's ranks follow from the running count within its partition plus the
    counts of the earlier partitions of its group (a table with one row per
    partition and group).  Only the at most two values per quantile are kept.
    The counted values are checkpointed, so the ranks every branch sees come
    from one partitioning even if a task is recomputed.
    """
    g = list(group_cols)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    spark = df.sparkSession
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = (df.select(*g, F.col(value).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    counted = vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = materialize(counted.repartitionByRange(nparts, *g, "_v").withColumn("_pid", F.spark_partition_id()))
    blocks = ranked.groupBy("_pid", *g).agg(F.sum("_c").alias("_bn"))
    by_group = Window.partitionBy(*g) if g else Window.partitionBy()
    blocks = (blocks
              .withColumn("_start", F.coalesce(F.sum("_bn").over(
                  by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_n", F.sum("_bn").over(by_group)))
    wanted = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        wanted += [F.floor(pos).cast("long"), F.ceil(pos).cast("long")]
    blocks = blocks.withColumn("_want", F.array(*wanted))
    cond = [F.col("_pid") == F.col("_b__pid")] + [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in g]
    b = blocks.select(*[F.col(c).alias(f"_b_{c}") for c in ["_pid", *g]],
                      "_start", "_n", "_want")
    so_far = Window.partitionBy("_pid", *g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (ranked.withColumn("_upto", F.sum("_c").over(so_far)).join(b, cond)
              .withColumn("_end", F.col("_start") + F.col("_upto"))
              .withColumn("_rank", F.explode(F.array_distinct(F.filter(
                  "_want", lambda r: (r < F.col("_end")) & (r >= F.col("_end") - F.col("_c"))))))
              .select(*g, "_n", "_rank", "_v"))
    aggs = []
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.max(F.when(F.col("_rank") == lo, F.col("_v")))
        v_hi = F.max(F.when(F.col("_rank") == hi, F.col("_v")))
        frac = F.max(pos - lo)
        aggs.append((v_lo + (v_hi - v_lo) * frac).alias(name))
    return picked.groupBy(*g).agg(F.max("_n").cast("bigint").alias("n"), *aggs)
