"""Profiling statistics.  Each returns a small long-format DataFrame.

Statistics over many columns of one table are fused into one aggregate, so the
table is scanned once; checks over single columns read only that column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, TimestampNTZType, TimestampType, DecimalType)

from tessera.functions.scalar import timestamp_text
from tessera.operators.aggregates import exact_quantiles
from tessera.operators.ordering import global_index
from tessera.operators.reshape import stack_columns

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
QUARTILES = (0.25, 0.5, 0.75)

SUMMARY_COLUMNS = ["ordinal", "column_name", "data_type", "n_non_null", "n_null",
                   "mean", "std", "min", "p25", "p50", "p75", "max"]


def is_numeric(dtype) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def as_text(col: str, dtype) -> Column:
    """A value as text: timestamps as ``YYYY-MM-DD HH:MM:SS``, numbers in plain decimal."""
    if isinstance(dtype, TimestampNTZType):
        return timestamp_text(col)
    if isinstance(dtype, TimestampType):
        return F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss")
    return F.col(col).cast("string")


def table_shape(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Row and column count."""
    out = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("bigint"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "n_rows", "n_columns")
    return out


def column_summary(df: DataFrame, quantiles: str = "exact", accuracy: int = 10000) -> DataFrame:
    """Per column, in table order: type, non-null and null counts and a numeric summary.

    Numeric columns get mean, sample standard deviation, min, quartiles and max
    over their non-null values; other columns get nulls there.  Quartiles are
    ``exact`` (linear interpolation, see ``exact_quantiles``), ``approx``
    (``percentile_approx`` with the given accuracy, bounded memory) or
    ``none`` (left null, for callers that need only counts).
    """
    fields = list(df.schema.fields)
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    per_col = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        num = is_numeric(f.dataType)
        v = c.cast("double")
        none = F.lit(None).cast("double")
        per_col.append(F.struct(
            F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(c).alias("n_non_null"), F.count_if(c.isNull()).cast("bigint").alias("n_null"),
            (F.avg(v) if num else none).alias("mean"),
            (F.stddev_samp(v) if num else none).alias("std"),
            (F.min(v) if num else none).alias("min"),
            (F.max(v) if num else none).alias("max")))
    summary = df.agg(F.array(*per_col).alias("_cols")).select(F.inline("_cols"))
    if not numeric or quantiles == "none":
        return summary.select(
            *[F.lit(None).cast("double").alias(n) if n in ("p25", "p50", "p75") else F.col(n)
              for n in SUMMARY_COLUMNS])
    long = stack_columns(df, numeric, name="column_name", value="value", as_type="double")
    if quantiles == "approx":
        q = long.groupBy("column_name").agg(
            F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"))
        q = q.select("column_name", *[F.col("_q")[i].alias(n)
                                      for i, n in enumerate(("p25", "p50", "p75"))])
    else:
        q = exact_quantiles(long, "value", QUARTILES, ["column_name"],
                            names=["p25", "p50", "p75"]).drop("n")
    return summary.join(q, "column_name", "left").select(*SUMMARY_COLUMNS)


def describe_categorical(df: DataFrame) -> DataFrame:
    """Per column: non-null count, distinct count, most frequent value (as text) and its count.

    Ties for the most frequent value go to the smallest text.  Values are
    counted per (column, value) first, so the per-column step only sees
    distinct values.
    """
    texts = df.select(*[as_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
    long = stack_columns(texts, texts.columns, name="column_name", value="value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("cnt").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_unique"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value"))).alias("_top"))
    order = {c: i for i, c in enumerate(df.columns)}
    spark = df.sparkSession
    names = literal_rows(spark, [(c, i) for c, i in order.items()], ["column_name", "_ord"])
    return (names.join(per_col, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
                    F.col("_top.value").alias("top"), (-F.col("_top.neg")).cast("bigint").alias("freq")))


def key_uniqueness(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Per column: rows, distinct values (null is one value) and whether no value repeats.

    One aggregate over the table counts the distinct values of every checked
    column (Spark expands each row once per column and pre-aggregates before
    the shuffle), so a table's checks cost one pass.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("n_distinct"))
                        for i, c in enumerate(columns)])
    return stats.select("_rows", F.inline(per_col)).select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("_rows").cast("bigint").alias("n_rows"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        (F.col("_rows") == F.coalesce("n_distinct", F.lit(0))).alias("is_unique"))


def duplicate_key_count(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Rows beyond the first per key tuple (null equals null); three copies count 2."""
    keys = list(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.sum("_n").cast("bigint").alias("n_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("_k")).select(
        F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce("n_rows", F.lit(0)) - F.col("_k")).cast("bigint").alias("n_duplicates"))


def count_values(df: DataFrame, column: str, table_name: str, by_value: bool = False) -> DataFrame:
    """Frequency of each non-null value of ``column``, with what ``rank_values`` ranks it by."""
    dtype = df.schema[column].dataType
    number = F.col(column).cast("double") if by_value and is_numeric(dtype) else F.lit(0.0)
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    as_text(column, dtype).alias("value"), "n", number.alias("_number"),
                    (F.lit(0) if by_value else -F.col("n")).cast("bigint").alias("_rarity")))


def rank_values(counts: DataFrame) -> DataFrame:
    """Rows of ``count_values``, of any number of columns, ranked from 1 within each column.

    All values are sorted together across the cluster, so a column may have as many as a table has rows.
    """
    column = ["table_name", "column_name"]
    placed = global_index(counts, [*column, "_number", "_rarity", "value"], "_at")
    # One row per counted column, however many values these have.
    first = F.broadcast(placed.groupBy(*column).agg(F.min("_at").alias("_first")))
    return placed.join(first, column).select(*column, "value", "n",
                                             (F.col("_at") - F.col("_first") + 1).cast("bigint").alias("rank"))


def value_counts(df: DataFrame, column: str, table_name: str, by_value: bool = False) -> DataFrame:
    """Frequency of each non-null value of ``column``, ranked 1.. by count desc, then value text.

    With ``by_value``, the rank follows the ascending value instead (numbers as doubles).

    Returns ``table_name, column_name, value, n, rank``.
    """
    return rank_values(count_values(df, column, table_name, by_value))


def distribution_by_value(df: DataFrame, column: str) -> DataFrame:
    """Frequency table of ``column`` sorted by ascending value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).orderBy(column))


def date_range(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """One minimum and one maximum over several timestamp columns together; nulls skipped."""
    cols = [F.col(c) for c in columns]
    lo = F.least(*cols) if len(cols) > 1 else cols[0]
    hi = F.greatest(*cols) if len(cols) > 1 else cols[0]
    return df.agg(F.min(lo).alias("min_ts"), F.max(hi).alias("max_ts")).select(
        F.lit(table_name).alias("table_name"), "min_ts", "max_ts")


def histogram(series: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width bin counts per series.

    ``series`` is long format ``(column_name, value)`` with non-null double
    values; ``bins`` maps each column name to its bin count.  With lo and hi the
    series' min and max (v-0.5 and v+0.5 for a constant series), bin i covers
    [lo + i*w, lo + (i+1)*w) with w = (hi-lo)/n, the last bin also holding hi.
    Empty bins are reported.  Returns ``column_name, bin, lower_edge, upper_edge, n``.
    """
    spark = series.sparkSession
    nbins = literal_rows(spark, list(bins.items()), ["column_name", "_bins"])
    bounds = (series.groupBy("column_name").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
              .join(nbins, "column_name")
              .select("column_name", "_bins",
                      F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
                      F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
              .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins")))
    x, lo, hi, n, w = F.col("value"), F.col("_lo"), F.col("_hi"), F.col("_bins"), F.col("_w")

    def edge(i: Column) -> Column:
        return i.cast("double") * w + lo

    guess = F.least(F.floor((x - lo) / (hi - lo) * n).cast("int"), n - 1)
    down = F.when(x < edge(guess), guess - 1).otherwise(guess)
    final = F.when((down < n - 1) & (x >= edge(down + 1)), down + 1).otherwise(down)
    # ``bounds`` has one row per series (a fixed, small set), so it is broadcast.
    counts = (series.join(F.broadcast(bounds), "column_name")
              .select("column_name", final.alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    all_bins = bounds.select("column_name", "_lo", "_w",
                             F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    # ``counts`` has at most one row per bin of each series, so it is broadcast.
    return (all_bins.join(F.broadcast(counts), ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("bigint").alias("bin"),
                    (F.col("bin").cast("double") * F.col("_w") + F.col("_lo")).alias("lower_edge"),
                    ((F.col("bin") + 1).cast("double") * F.col("_w") + F.col("_lo")).alias("upper_edge"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` (file position for raw tables)."""
    return df.orderBy(*order).limit(n)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def literal_rows(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A small table of literal rows, built in the JVM (no Python workers needed)."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(r, names)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
