"""Single-step jobs: each applies one operator to the raw table it is used on in
the star-schema build or the profiling, over the whole table.  They make each
operator runnable and checkable on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import parse_timestamp_text, product_volume
from tessera.operators.aggregates import group_centroid, group_mean, group_sum_max
from tessera.operators.dedup import assign_surrogate_key, distinct_rows, keep_first
from tessera.operators.joins import left_join, translate_values
from tessera.operators.profiling import (column_summary, date_range, describe_categorical,
                                         distribution_by_value, duplicate_key_count, histogram,
                                         key_uniqueness, preview_rows, table_shape, value_counts)
from tessera.operators.reshape import stack_columns
from tessera.operators.windows import latest_per_key, window_group_max
from tessera.plans.profile import series_frame
from tessera.plans.warehouse import ORDER_COLUMNS, ITEM_COLUMNS, StarSchema
from tessera.sources.position import POSITION
from tessera.sources.tables import read_table


def source_position(spark: SparkSession, root: str) -> DataFrame:
    """Buyer records with their 0-based position in the source file."""
    return read_table(spark, root, "order_customers", position=True)


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The key lookup columns of the customer records."""
    return read_table(spark, root, "order_customers").select("customer_id", "customer_unique_id")


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Products with the misspelt length columns renamed."""
    return read_table(spark, root, "products").withColumnsRenamed({
        "product_name_lenght": "product_name_length",
        "product_description_lenght": "product_description_length"})


def filter_equal_columns(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose answer time equals their order's latest answer time (null never matches)."""
    reviews = read_table(spark, root, "order_reviews").withColumn(
        "review_answer_timestamp", parse_timestamp_text("review_answer_timestamp"))
    with_max = window_group_max(reviews, "order_id", "review_answer_timestamp", "_latest")
    return with_max.where(F.col("review_answer_timestamp") == F.col("_latest")).drop("_latest")


def drop_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Non-null description lengths of products."""
    return read_table(spark, root, "products").select("product_description_lenght").na.drop()


def distinct_rows_step(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation without exact repeats."""
    return distinct_rows(read_table(spark, root, "geolocation"))


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First buyer record per customer id in file order (with its position)."""
    return keep_first(read_table(spark, root, "order_customers", position=True), "customer_id")


def assign_surrogate_key_step(spark: SparkSession, root: str) -> DataFrame:
    """First seller row per id keyed by its file position + 1."""
    kept = keep_first(read_table(spark, root, "sellers", position=True), "seller_id")
    return assign_surrogate_key(kept, "seller_key").drop(POSITION)


def left_join_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every item with each matching order row (null keys match)."""
    return left_join(read_table(spark, root, "order_items").select(*ITEM_COLUMNS),
                     read_table(spark, root, "market_orders").select(*ORDER_COLUMNS), "order_id", null_safe=True)


def left_join_composite(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with the coordinates of their exact (zip, city, state)."""
    star = StarSchema(spark, root)
    return left_join(read_table(spark, root, "sellers"), star.geolocation_cleaned(),
                     ["seller_zip_code_prefix", "seller_city", "seller_state"],
                     right_on=["zip_code_prefix", "city", "state"])


def lookup_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Items with the product dimension's key (null keys match; no match gives null)."""
    star = StarSchema(spark, root)
    return left_join(read_table(spark, root, "order_items").select(*ITEM_COLUMNS),
                     star.dim_products().select("product_id", "product_key"), "product_id", null_safe=True)


def translate_values_step(spark: SparkSession, root: str) -> DataFrame:
    """Products with categories replaced by their English names where translated."""
    return translate_values(read_table(spark, root, "products"), "product_category_name",
                            read_table(spark, root, "category_translation", position=True),
                            "product_category_name", "product_category_name_english")


def group_centroid_step(spark: SparkSession, root: str) -> DataFrame:
    """Mean coordinates per (zip, city, state) of all geolocation rows."""
    return group_centroid(read_table(spark, root, "geolocation"),
                          ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"],
                          "geolocation_lat", "geolocation_lng")


def group_sum_max_step(spark: SparkSession, root: str) -> DataFrame:
    """Per order: exact payment total and largest instalment count."""
    return group_sum_max(read_table(spark, root, "order_payments"), "order_id", "payment_value",
                         "payment_installments", "total_payment_value", "payment_installments")


def group_mean_step(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per order over all its reviews."""
    return group_mean(read_table(spark, root, "order_reviews"), "order_id", "review_score", "mean_review_score")


def window_group_max_step(spark: SparkSession, root: str) -> DataFrame:
    """Each review with its order's latest answer time."""
    reviews = read_table(spark, root, "order_reviews").withColumn(
        "review_answer_timestamp", parse_timestamp_text("review_answer_timestamp"))
    return window_group_max(reviews, "order_id", "review_answer_timestamp", "latest_answer_timestamp")


def latest_per_key_step(spark: SparkSession, root: str) -> DataFrame:
    """Every review tied at its order's latest answer time."""
    reviews = read_table(spark, root, "order_reviews").withColumn(
        "review_answer_timestamp", parse_timestamp_text("review_answer_timestamp"))
    return latest_per_key(reviews, "order_id", "review_answer_timestamp")


def preview_rows_step(spark: SparkSession, root: str) -> DataFrame:
    """The first five order rows in file order."""
    return preview_rows(read_table(spark, root, "market_orders", position=True), [POSITION])


def distribution_by_value_step(spark: SparkSession, root: str) -> DataFrame:
    """Review score counts by ascending score."""
    return distribution_by_value(read_table(spark, root, "order_reviews"), "review_score")


def stack_columns_step(spark: SparkSession, root: str) -> DataFrame:
    """Purchase and customer delivery times of orders folded into one column, nulls dropped."""
    return stack_columns(read_table(spark, root, "market_orders"),
                         ["order_purchase_timestamp", "order_delivered_customer_date"], ids=["order_id"])


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Review date texts parsed to naive timestamps (null where they do not parse)."""
    r = read_table(spark, root, "order_reviews")
    return r.select("review_id", "order_id", parse_timestamp_text("review_creation_date").alias("review_creation_date"),
                    parse_timestamp_text("review_answer_timestamp").alias("review_answer_timestamp"))


def product_volume_step(spark: SparkSession, root: str) -> DataFrame:
    """Product volumes (length x height x width), rows with a null factor dropped."""
    p = read_table(spark, root, "products")
    return p.select("product_id", product_volume().alias("product_volume")).na.drop(subset=["product_volume"])


def table_shape_step(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the order items."""
    return table_shape(read_table(spark, root, "order_items"), "order_items")


def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Position, type and non-null count of each order-item column."""
    return column_summary(read_table(spark, root, "order_items"), quantiles="none").select(
        "ordinal", "column_name", "data_type", "n_non_null")


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per product column."""
    return column_summary(read_table(spark, root, "products"), quantiles="none").select("column_name", "n_null")


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, standard deviation, min, exact quartiles and max of each numeric payment column."""
    s = column_summary(read_table(spark, root, "order_payments"))
    return s.where(F.col("data_type").isin("int", "bigint", "double")).select(
        "column_name", F.col("n_non_null").alias("n"), "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_categorical_step(spark: SparkSession, root: str) -> DataFrame:
    """Every seller column described as categories."""
    return describe_categorical(read_table(spark, root, "sellers"))


def key_uniqueness_step(spark: SparkSession, root: str) -> DataFrame:
    """Whether review ids and order ids of reviews are unique."""
    return key_uniqueness(read_table(spark, root, "order_reviews"), ["review_id", "order_id"], "order_reviews")


def duplicate_key_count_step(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond the first per (order id, payment sequence)."""
    return duplicate_key_count(read_table(spark, root, "order_payments"), ["order_id", "payment_sequential"],
                               "order_payments")


def value_counts_step(spark: SparkSession, root: str) -> DataFrame:
    """Order status frequencies, most frequent first."""
    return value_counts(read_table(spark, root, "market_orders"), "order_status", "market_orders")


def date_range_step(spark: SparkSession, root: str) -> DataFrame:
    """One range over purchase and customer delivery times of orders."""
    return date_range(read_table(spark, root, "market_orders"),
                      ["order_purchase_timestamp", "order_delivered_customer_date"], "market_orders")


def histogram_step(spark: SparkSession, root: str) -> DataFrame:
    """30-bin histogram of payment values."""
    bins = {"payment_value": 30}
    return histogram(series_frame(read_table(spark, root, "order_payments"), bins), bins)
