"""Data-quality checks on the raw tables and models.

Checks that flag rows also write them to a quarantine table under the job's
output folder, so the flagged rows can be inspected or repaired.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import fold_text, parse_timestamp_text
from tessera.operators.profiling import union_all
from tessera.operators.dedup import keep_first
from tessera.plans.warehouse import StarSchema
from tessera.session import job_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

# Ids whose rows should agree when repeated.
ID_COLUMNS = {"market_orders": "order_id", "order_customers": "customer_id", "products": "product_id",
              "sellers": "seller_id", "category_translation": "product_category_name"}

# (child table, child column, parent table, parent column)
RELATIONSHIPS = [
    ("order_items", "order_id", "market_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("market_orders", "customer_id", "order_customers", "customer_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
]

# The country's bounding box in degrees (inclusive).
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)


def conflicting_id_versions(spark: SparkSession, root: str) -> DataFrame:
    """Ids found in several rows that differ (keep-first deduplication picks one silently)."""
    parts = []
    for table, id_col in ID_COLUMNS.items():
        df = read_table(spark, root, table)
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = versions.groupBy(id_col).agg(F.sum("_n").cast("bigint").alias("n_rows"),
                                              F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        parts.append(per_id.where(F.col("n_versions") > 1).select(
            F.lit(table).alias("table_name"), F.col(id_col).cast("string").alias("id_value"),
            "n_rows", "n_versions"))
    return union_all(parts)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Per relationship: child rows, null references, and non-null references with no parent.

    Orphan rows are written to ``<job dir>/<child>__<column>``.
    """
    folder = job_dir(spark, "orphan_references", root)
    parts, quarantined = [], []
    for child, col, parent, pcol in RELATIONSHIPS:
        c = read_table(spark, root, child)
        keys = read_table(spark, root, parent).select(F.col(pcol).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        flagged = c.join(keys, F.col(col) == F.col("_k"), "left")
        orphan = F.col(col).isNotNull() & F.col("_hit").isNull()
        quarantined.append((flagged.where(orphan).drop("_k", "_hit"), f"{folder}/{child}__{col}"))
        parts.append(flagged.agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.count_if(F.col(col).isNull()).cast("bigint").alias("n_null"),
                                 F.count_if(orphan).cast("bigint").alias("n_orphans"))
                     .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                             F.lit(parent).alias("parent_table"), "n_rows", "n_null", "n_orphans"))
    # The quarantine tables are independent small writes: run them side by side.
    with ThreadPoolExecutor(max_workers=len(quarantined)) as pool:
        list(pool.map(lambda item: write_table(*item), quarantined))
    return union_all(parts)


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments differ from item price plus freight by more than one cent.

    Written as a review table.
    """
    star = StarSchema(spark, root)
    items = (star.raw("order_items").where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg((F.coalesce(F.sum(F.col("price").cast("decimal(18,2)")), F.lit(0))
                   + F.coalesce(F.sum(F.col("freight_value").cast("decimal(18,2)")), F.lit(0)))
                  .cast("decimal(28,2)").alias("_items")))
    pays = star.payments_agg().select("order_id", F.col("total_payment_value").cast("decimal(28,2)").alias("_paid"))
    both = items.join(pays, "order_id", "full")
    diff = F.col("_paid") - F.col("_items")
    out = (both.where(F.col("_items").isNull() | F.col("_paid").isNull() | (F.abs(diff) > F.lit(0.01)))
           .select("order_id", F.col("_items").cast("double").alias("items_total"),
                   F.col("_paid").cast("double").alias("payments_total"), diff.cast("double").alias("difference")))
    return write_table(out, job_dir(spark, "order_payment_reconciliation", root))


def order_timeline_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """(order, rule) pairs where the current order row contradicts the order life cycle.

    Written as a quarantine table.
    """
    o = StarSchema(spark, root).orders()
    purchase, approved = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    carrier, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    status = F.col("order_status")
    rules = {
        "approved_before_purchase": approved < purchase,
        "carrier_before_approval": carrier < approved,
        "delivered_before_carrier": delivered < carrier,
        "delivered_without_date": (status == "delivered") & delivered.isNull(),
        "date_without_delivered": delivered.isNotNull() & ~F.coalesce(status == "delivered", F.lit(False)),
    }
    flags = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
                     lambda x: x.isNotNull())
    out = o.select("order_id", F.explode(flags).alias("rule"))
    return write_table(out, job_dir(spark, "order_timeline_anomalies", root))


def zip_city_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Zip prefixes whose geolocation rows spell the city several ways, and how many
    spellings remain after folding accents, case and white space."""
    geo = (read_table(spark, root, "geolocation")
           .where(F.col("geolocation_zip_code_prefix").isNotNull() & F.col("geolocation_city").isNotNull()))
    spellings = geo.groupBy("geolocation_zip_code_prefix", "geolocation_city").agg(F.count(F.lit(1)).alias("_n"))
    folded = spellings.withColumn("_folded", fold_text("geolocation_city"))
    return (folded.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_spellings"),
                 F.count_distinct("_folded").cast("bigint").alias("n_folded"))
            .where(F.col("n_spellings") > 1))


def geolocation_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Points outside the country's bounding box, with their row counts.

    Outlying rows are written to a quarantine table.
    """
    geo = read_table(spark, root, "geolocation")
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    outside = lat.isNotNull() & lng.isNotNull() & ~(lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE))
    flagged = geo.where(outside)
    write_table(flagged, job_dir(spark, "geolocation_outliers", root) + "/quarantine")
    return flagged.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                           lat.alias("lat"), lng.alias("lng")).agg(F.count(F.lit(1)).alias("n_rows"))


def unmatched_locations(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension: rows without coordinates, and how many of those have an unknown zip."""
    star = StarSchema(spark, root)
    geo = star.geolocation_cleaned()
    exact = geo.select("zip_code_prefix", "city", "state").withColumn("_hit", F.lit(True))
    zips = geo.select(F.col("zip_code_prefix").alias("_z")).distinct().withColumn("_zip_hit", F.lit(True))
    parts = []
    for name, prefix, rows in (("dim_customers", "customer", star.raw("order_customers", True)),
                               ("dim_sellers", "seller", star.raw("sellers", True))):
        kept = keep_first(rows, f"{prefix}_id")
        zc, cc, sc = f"{prefix}_zip_code_prefix", f"{prefix}_city", f"{prefix}_state"
        m = (kept.join(exact, (F.col(zc) == F.col("zip_code_prefix")) & (F.col(cc) == F.col("city"))
                       & (F.col(sc) == F.col("state")), "left")
             .join(zips, F.col(zc) == F.col("_z"), "left"))
        unmatched = F.col("_hit").isNull()
        parts.append(m.agg(F.count(F.lit(1)).alias("n_rows"),
                           F.count_if(unmatched).cast("bigint").alias("n_unmatched"),
                           F.count_if(unmatched & F.col("_zip_hit").isNull()).cast("bigint").alias("n_zip_absent"))
                     .select(F.lit(name).alias("dimension_name"), "n_rows", "n_unmatched", "n_zip_absent"))
    return union_all(parts)


def unmapped_categories(spark: SparkSession, root: str) -> DataFrame:
    """Product categories (first row per product) with no exactly equal translation key."""
    star = StarSchema(spark, root)
    kept = keep_first(star.raw("products", True), "product_id").where(F.col("product_category_name").isNotNull())
    keys = star.raw("category_translation").select("product_category_name").distinct()
    return (kept.join(keys, "product_category_name", "left_anti")
            .groupBy("product_category_name").agg(F.count(F.lit(1)).alias("n_products")))


def review_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Review rows whose date text does not parse, or answered before they were created."""
    r = read_table(spark, root, "order_reviews")
    created, answered = parse_timestamp_text("review_creation_date"), parse_timestamp_text("review_answer_timestamp")
    bad = ((F.col("review_creation_date").isNotNull() & created.isNull())
           | (F.col("review_answer_timestamp").isNotNull() & answered.isNull()))
    rule = (F.when(bad, F.lit("unparsable"))
            .when(created.isNotNull() & answered.isNotNull() & (answered < created), F.lit("answer_before_creation")))
    return (r.select(rule.alias("rule")).where(F.col("rule").isNotNull())
            .groupBy("rule").agg(F.count(F.lit(1)).alias("n_rows")))
