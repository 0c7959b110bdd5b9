"""Profiling of the raw tables.

A table's profile is its per-column summary plus the checks chosen for it:
key uniqueness, composite-key duplicates, value frequencies, one date range
over several columns, equal-width histograms, a categorical description and a
five-row preview in file order.  ``profile_table`` returns them as named
DataFrames; the jobs write them as result tables and return the summary.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import parse_timestamp_text, product_volume
from tessera.operators.profiling import (
    SUMMARY_COLUMNS, column_summary, count_values, date_range, describe_categorical, duplicate_key_count,
    histogram, key_uniqueness, preview_rows, rank_values, table_shape, union_all,
)
from tessera.operators.reshape import stack_columns
from tessera.plans.loads import load_tables_to, read_csv_exports, typed_tables
from tessera.plans.warehouse import FACT_COLUMNS, StarSchema
from tessera.schemas import RAW_TABLES, TIMESTAMP_TEXT_COLUMNS, raw_schema
from tessera.session import job_dir
from tessera.sources.position import POSITION
from tessera.sources.tables import read_raw, read_table


@dataclass(frozen=True)
class ProfileSpec:
    """Which checks to run on one raw table."""
    unique: tuple[str, ...] = ()
    composite_key: tuple[str, ...] = ()
    frequencies: tuple[str, ...] = ()
    by_value: tuple[str, ...] = ()  # of the frequencies, those listed by ascending value
    date_range: tuple[str, ...] = ()
    histograms: dict[str, int] = field(default_factory=dict)
    categorical: bool = False


# Derived series that histograms may name besides raw columns.
DERIVED_SERIES = {"product_volume": product_volume}

PROFILES: dict[str, ProfileSpec] = {
    "market_orders": ProfileSpec(
        unique=("order_id",), frequencies=("order_status",),
        date_range=("order_purchase_timestamp", "order_delivered_customer_date"),
        categorical=True),
    "order_reviews": ProfileSpec(
        unique=("review_id", "order_id"), composite_key=("review_id", "order_id"),
        frequencies=("review_score",), by_value=("review_score",),
        date_range=("review_creation_date", "review_answer_timestamp")),
    "order_payments": ProfileSpec(
        unique=("order_id", "payment_sequential"), composite_key=("order_id", "payment_sequential"),
        frequencies=("payment_type",),
        histograms={"payment_installments": 30, "payment_value": 30}),
    "order_items": ProfileSpec(
        unique=("order_id", "order_item_id", "product_id", "seller_id"),
        composite_key=("order_id", "order_item_id", "product_id", "seller_id"),
        histograms={"price": 50, "freight_value": 50}),
    "products": ProfileSpec(
        unique=("product_id",), frequencies=("product_category_name",),
        histograms={"product_description_lenght": 50, "product_photos_qty": 30,
                    "product_weight_g": 50, "product_volume": 50}),
    "sellers": ProfileSpec(unique=("seller_id",), frequencies=("seller_city", "seller_state")),
    "order_customers": ProfileSpec(
        unique=("customer_id", "customer_unique_id"),
        frequencies=("customer_city", "customer_state")),
    "geolocation": ProfileSpec(
        unique=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                "geolocation_city", "geolocation_state"),
        composite_key=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                       "geolocation_city", "geolocation_state"),
        frequencies=("geolocation_city", "geolocation_state")),
}

PROFILED_TABLES = tuple(PROFILES)


def series_frame(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Long ``(column_name, value)`` frame of the histogram series, nulls dropped."""
    cols = [(DERIVED_SERIES[n]() if n in DERIVED_SERIES else F.col(n)).cast("double").alias(n)
            for n in bins]
    return stack_columns(df.select(*cols), list(bins), name="column_name", value="value")


def _timestamps_parsed(table: str, df: DataFrame) -> DataFrame:
    """The table with its timestamp text columns parsed, for range checks."""
    for c in TIMESTAMP_TEXT_COLUMNS.get(table, ()):
        df = df.withColumn(c, parse_timestamp_text(c))
    return df


def profile_table(table: str, df: DataFrame, spec: ProfileSpec | None = None,
                  quantiles: str = "exact") -> dict[str, DataFrame]:
    """All profile results of one raw table.  ``df`` carries ``_src_pos``."""
    spec = spec or PROFILES[table]
    data = df.drop(POSITION)
    out = {
        "summary": column_summary(data, quantiles=quantiles),
        "shape": table_shape(data, table),
        "preview": preview_rows(df, [POSITION]).drop(POSITION),
    }
    if spec.unique:
        out["uniqueness"] = key_uniqueness(data, spec.unique, table)
    if spec.composite_key:
        out["duplicates"] = duplicate_key_count(data, spec.composite_key, table)
    if spec.frequencies:
        out["value_counts"] = rank_values(union_all([count_values(data, c, table, by_value=c in spec.by_value)
                                                     for c in spec.frequencies]))
    if spec.date_range:
        out["date_range"] = date_range(_timestamps_parsed(table, data), spec.date_range, table)
    if spec.histograms:
        out["histograms"] = histogram(series_frame(data, spec.histograms), spec.histograms) \
            .select(F.lit(table).alias("table_name"), "*")
    if spec.categorical:
        out["categorical"] = describe_categorical(data)
    return out


def write_results(results: dict[str, DataFrame], folder: str, threads: int = 8) -> None:
    """Write each named result of a profile run to its own table ``<folder>/<name>``.

    The results are small and independent, so they are written by concurrent Spark jobs.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(f"{folder}/{item[0]}"), results.items()))


def run_profile(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Profile one raw table: write every result, return the column summary."""
    folder = job_dir(spark, f"profile_{table}", root)
    results = profile_table(table, read_table(spark, root, table, position=True))
    write_results(results, folder)
    return spark.read.schema(results["summary"].schema).parquet(f"{folder}/summary")


def profile_market_orders(spark: SparkSession, root: str) -> DataFrame:
    """Profile of market_orders (no numeric column; see its categorical description)."""
    return run_profile(spark, root, "market_orders")


def profile_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Profile of order_reviews: id uniqueness, (review, order) repeats, score counts, one date range over both review dates."""
    return run_profile(spark, root, "order_reviews")


def profile_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Profile of order_payments: id uniqueness, (order, sequence) repeats, payment type counts, 30-bin histograms of instalments and value."""
    return run_profile(spark, root, "order_payments")


def profile_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Profile of order_items: uniqueness of the four ids, repeats of the four together, 50-bin histograms of price and freight."""
    return run_profile(spark, root, "order_items")


def profile_products(spark: SparkSession, root: str) -> DataFrame:
    """Profile of products: id uniqueness, untranslated category counts, histograms of description length, photos, weight and volume."""
    return run_profile(spark, root, "products")


def profile_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Profile of sellers: id uniqueness, city and state counts."""
    return run_profile(spark, root, "sellers")


def profile_order_customers(spark: SparkSession, root: str) -> DataFrame:
    """Profile of order_customers: order-level and person id uniqueness, city and state counts."""
    return run_profile(spark, root, "order_customers")


def profile_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Profile of geolocation: uniqueness of each column, repeats of whole rows, city and state counts."""
    return run_profile(spark, root, "geolocation")


def profile_tables(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Profile ``tables`` (each with ``_src_pos``) in one run.

    Every result is written to ``<folder>/<table>.<result>``; the return value is
    the union of the column summaries with ``table_name`` added.
    """
    results = {f"{table}.{name}": result for table, df in tables.items() for name, result in profile_table(table, df).items()}
    write_results(results, folder)
    spark = next(iter(tables.values())).sparkSession
    return union_all([spark.read.schema(results[f"{t}.summary"].schema).parquet(f"{folder}/{t}.summary")
                      .select(F.lit(t).alias("table_name"), *SUMMARY_COLUMNS) for t in tables])


def profile_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Profile every raw table but the translation in one run."""
    return profile_tables(read_raw(spark, root, PROFILED_TABLES, position=True), job_dir(spark, "profile_raw_tables", root))


def profile_csv_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Profile the marketplace's CSV exports (see ``loads.read_csv_exports``) as delivered.

    Review dates stay text.  Values that do not convert to their column's type count
    as null; their rows are kept apart in ``<job dir>/quarantine``.
    """
    folder = job_dir(spark, "profile_csv_exports", exports)
    load_tables_to(read_csv_exports(spark, exports, PROFILED_TABLES), folder, raw_schema)
    return profile_tables(typed_tables(spark, folder, PROFILED_TABLES), f"{folder}/results")


# Individual checks over all profiled tables.

def key_uniqueness_checks(spark: SparkSession, root: str) -> DataFrame:
    """Whether each checked id column has no value twice (null counted as one value)."""
    return union_all([key_uniqueness(read_table(spark, root, t), PROFILES[t].unique, t)
                      for t in PROFILED_TABLES if PROFILES[t].unique])


def composite_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond the first per composite key, for each table with a composite key check."""
    return union_all([duplicate_key_count(read_table(spark, root, t), PROFILES[t].composite_key, t)
                      for t in PROFILED_TABLES if PROFILES[t].composite_key])


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and rank of each non-null value of the categorical columns checked."""
    return rank_values(union_all([count_values(read_table(spark, root, t), c, t)
                                  for t in PROFILED_TABLES for c in PROFILES[t].frequencies]))


def date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest time over each table's checked date columns together."""
    return union_all([date_range(_timestamps_parsed(t, read_table(spark, root, t)),
                                 PROFILES[t].date_range, t)
                      for t in PROFILED_TABLES if PROFILES[t].date_range])


def histograms(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width bin counts for every charted numeric series."""
    parts = []
    for t in PROFILED_TABLES:
        bins = PROFILES[t].histograms
        if bins:
            parts.append(histogram(series_frame(read_table(spark, root, t), bins), bins)
                         .select(F.lit(t).alias("table_name"), "*"))
    return union_all(parts)


def approx_column_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Numeric summary of the charted series with approximate (bounded-memory) quartiles.

    Count, mean, min and max are exact; quartiles come from
    ``percentile_approx`` (relative rank error about 1/10,000).
    """
    parts = []
    for t in PROFILED_TABLES:
        bins = PROFILES[t].histograms
        if bins:
            parts.append(series_frame(read_table(spark, root, t), bins))
    long = union_all(parts)
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("_q")).select(
        "column_name", "n", "mean", "min", "max",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def describe_categorical_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every column of market_orders described as categories."""
    return describe_categorical(read_table(spark, root, "market_orders"))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows over all columns and the exact repeats."""
    parts = []
    for t in RAW_TABLES:
        df = read_table(spark, root, t)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                                 F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
                     .select(F.lit(t).alias("table_name"), "n_rows", "n_distinct",
                             (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats")))
    return union_all(parts)


def row_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Item, order and fact row counts side by side: the fact exceeds the items only
    where repeated order rows multiply them."""
    star = StarSchema(spark, root)
    # Only the join with the orders can multiply items, so the rows are counted without the others.
    fact_shape = table_shape(star.fact_order_items("order_id", "order_status"), "fact_order_items").withColumn(
        "n_columns", F.lit(len(FACT_COLUMNS)).cast("bigint"))
    return union_all([table_shape(star.raw("order_items"), "order_items"),
                      table_shape(star.raw("market_orders"), "market_orders"),
                      fact_shape])
