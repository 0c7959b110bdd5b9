"""Where modelled values come from, and what modelling leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import parse_timestamp_text
from tessera.operators.joins import left_join
from tessera.operators.profiling import union_all
from tessera.plans.warehouse import StarSchema
from tessera.session import job_dir
from tessera.sources.position import POSITION
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

# Each dimension with its raw table and id.
DIMENSIONS = {"dim_customers": ("order_customers", "customer_id"), "dim_sellers": ("sellers", "seller_id"),
              "dim_products": ("products", "product_id")}


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The rows of ``reviews`` that ``latest_review_scores`` averages: all at their order's latest answer time."""
    answered = reviews.withColumn("_answered", parse_timestamp_text("review_answer_timestamp")).where("_answered IS NOT NULL")
    latest = answered.groupBy(F.col("order_id").alias("_order")).agg(F.max("_answered").alias("_latest"))
    return (answered.join(latest, (F.col("order_id") == F.col("_order")) & (F.col("_answered") == F.col("_latest")))
            .select(*reviews.columns))


def fact_row_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Trace every row of the order-item fact to the raw rows that its values come from.

    A fact row is known by the file positions of its item and of its order row
    (null if none matches).  There is one row per raw row behind it, with that row's
    table and file position.  The joins are those of the fact; only ids and
    positions take part.  Written to the job's folder.
    """
    star = StarSchema(spark, root)
    items = star.raw("order_items", True).select("order_id", "product_id", "seller_id", F.col(POSITION).alias("item_position"))
    orders = star.raw("market_orders", True).select("order_id", "customer_id", F.col(POSITION).alias("order_position"))
    no_id = F.col("order_id").isNull()
    rows = (left_join(items.where(~no_id), orders, "order_id")
            .unionByName(left_join(items.where(no_id), orders.where(no_id), "order_id", null_safe=True)))
    single = rows
    for table, column in DIMENSIONS.values():
        # A surrogate key is the position of the row that the dimension keeps, and one more.
        single = left_join(single, star.key_map(table, column, f"_{table}"), column, null_safe=True)
    sources = {"order_items": F.col("item_position"), "market_orders": F.col("order_position")}
    sources |= {table: F.col(f"_{table}") - 1 for table, _ in DIMENSIONS.values()}
    single = (single.select("item_position", "order_position", F.explode(F.array(*[
                  F.struct(F.lit(table).alias("table_name"), at.alias("source_position")) for table, at in sources.items()])).alias("s"))
              .select("item_position", "order_position", "s.*").where("source_position IS NOT NULL"))
    parts = [single]
    reviews = star.raw("order_reviews", True).select("order_id", "review_answer_timestamp", POSITION)
    for table, behind in (("order_payments", star.raw("order_payments", True)), ("order_reviews", latest_reviews(reviews))):
        parts.append(rows.join(behind.select("order_id", F.col(POSITION).alias("source_position")), "order_id")
                     .select("item_position", "order_position", F.lit(table).alias("table_name"), "source_position"))
    return write_table(union_all(parts), job_dir(spark, "fact_row_lineage", root))


def dropped_values(df: DataFrame, column: str) -> DataFrame:
    """Per id (``column``) of ``df`` and attribute, the values of later rows that differ from the first row's.

    Null equals null.  Ids whose rows are all equal are set aside by counts alone.
    """
    others = [c for c in df.columns if c not in (column, POSITION)]
    versions = df.groupBy(column, *others).agg(F.count(F.lit(1)).alias("_n"), F.min(POSITION).alias(POSITION))
    # From here on, a row stands for all equal rows of its id.
    kept = versions.groupBy(F.col(column).alias("_id")).agg(
        F.min(F.struct(POSITION, *others)).alias("_kept"), F.count(F.lit(1)).alias("_versions")).where("_versions > 1")
    pairs = versions.join(kept, F.col(column).eqNullSafe(F.col("_id"))).where(F.col(POSITION) != F.col(f"_kept.{POSITION}"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_kept.{c}").cast("string").alias("kept_value"),
                                F.col(c).cast("string").alias("dropped_value")) for c in others])
    return (pairs.select(F.col(column).cast("string").alias("id"), "_n", POSITION, F.explode(values).alias("v"))
            .select("id", "_n", POSITION, "v.*").where(~F.col("kept_value").eqNullSafe(F.col("dropped_value")))
            .groupBy("id", "column_name", "kept_value", "dropped_value")
            .agg(F.sum("_n").alias("n_rows"), F.min(POSITION).alias("first_position")))


def dimension_change_log(spark: SparkSession, root: str) -> DataFrame:
    """What keep-first deduplication drops: per dimension id, the values in which later rows differ from the kept one."""
    return union_all([dropped_values(read_table(spark, root, table, position=True), column).select(F.lit(name).alias("dimension_name"), "*")
                      for name, (table, column) in DIMENSIONS.items()])
