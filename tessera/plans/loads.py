"""Loading jobs: typed raw tables, the full star-schema build, the partitioned
fact, an incremental day-by-day fact load, stable surrogate keys, a type 2
address history, an order snapshot merge and the CSV export round trip.

Every job writes under its own output folder (``session.job_dir``) and
replaces what an earlier run wrote there, so restarts are idempotent.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from tessera.functions.scalar import day_text, month_text
from tessera.operators.dedup import assign_surrogate_key, keep_first, keep_last
from tessera.operators.ordering import global_index
from tessera.operators.profiling import table_shape, union_all
from tessera.operators.windows import sequence_within_group
from tessera.plans.warehouse import ORDER_COLUMNS, StarSchema, fact_order_items
from tessera.schemas import RAW_TABLES, TIMESTAMP_TEXT_COLUMNS, raw_schema
from tessera.session import job_dir
from tessera.sources.csv import conform, read_csv_export, read_csv_fields, write_csv_export
from tessera.sources.position import FILE, POSITION, number_rows
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_raw, read_table


def _parallel(fn, items, threads: int = 8):
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fn, items))


def typed_schema(table: str):
    """The declared schema with timestamp text columns typed as timestamps."""
    text_ts = set(TIMESTAMP_TEXT_COLUMNS.get(table, ()))
    return StructType([StructField(f.name, TimestampNTZType() if f.name in text_ts else f.dataType, True)
                       for f in raw_schema(table).fields])


def load_tables_to(tables: dict[str, DataFrame], folder: str, schema: Callable[[str], StructType] = typed_schema) -> DataFrame:
    """Convert every raw table to its ``schema``, write valid rows to ``<folder>/typed/<table>``
    and rejected rows, with the reason, to ``<folder>/quarantine/<table>``.  Columns that say
    where a row stood in its file are kept.  Returns the per-table counts."""
    def one(item):
        table, df = item
        checked = conform(df, schema(table))
        valid = write_table(checked.where(F.col("_reject_reason").isNull()).drop("_reject_reason"),
                            f"{folder}/typed/{table}")
        rejected = write_table(checked.where(F.col("_reject_reason").isNotNull()),
                               f"{folder}/quarantine/{table}")
        return valid, rejected

    written = _parallel(one, tables.items())
    # One job counts every written table: (table, kind, rows) rows, then one row per table.
    counts = union_all([df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "n")
        for table, pair in zip(tables, written) for kind, df in zip(("valid", "rejected"), pair)])
    per_table = counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("kind") == "valid", F.col("n"))).cast("bigint").alias("n_valid"),
        F.sum(F.when(F.col("kind") == "rejected", F.col("n"))).cast("bigint").alias("n_rejected"))
    return per_table.select("table_name", (F.col("n_valid") + F.col("n_rejected")).alias("n_rows"),
                            "n_valid", "n_rejected")


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw tables with file positions, plus a quarantine of rows that do not convert."""
    return load_tables_to(read_raw(spark, root, position=True), job_dir(spark, "load_raw_tables", root))


def typed_tables(spark: SparkSession, folder: str, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """Every row of the loaded tables.  Quarantined rows count too, with null for the
    value that did not convert: a review with a bad creation date still has its score."""
    tables = {t: spark.read.schema(spark.read.parquet(f"{folder}/typed/{t}").schema)
              .parquet(f"{folder}/typed/{t}", f"{folder}/quarantine/{t}") for t in names}
    return {t: number_rows(df) if FILE in df.columns else df for t, df in tables.items()}


def write_star_schema(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Build the star schema from the tables loaded to ``folder``: the dimensions, then the two
    order measures, then the fact from the written tables, all below ``<folder>/models``, and
    the row-count reconciliation in ``<folder>/reconciliation``.  Returns what was written."""
    star = StarSchema(spark, folder, tables=typed_tables(spark, folder))
    models = f"{folder}/models"

    def write(item):
        name, df = item
        return name, write_table(df, f"{models}/{name}")

    written = dict(_parallel(write, [("geolocation_cleaned", star.geolocation_cleaned()),
                                     ("dim_customers", star.dim_customers()),
                                     ("dim_sellers", star.dim_sellers()),
                                     ("dim_products", star.dim_products())]))
    written.update(_parallel(write, [("payments_agg", star.payments_agg()),
                                     ("latest_review_scores", star.latest_review_scores())]))
    fact = fact_order_items(star.raw("order_items"), star.raw("market_orders"), written["dim_customers"],
                            written["dim_sellers"], written["dim_products"], written["payments_agg"],
                            written["latest_review_scores"])
    written["fact_order_items"] = write_table(fact, f"{models}/fact_order_items")
    order = ["order_items", "market_orders", "geolocation_cleaned", "dim_customers", "dim_sellers",
             "dim_products", "payments_agg", "latest_review_scores", "fact_order_items"]
    shapes = [table_shape(star.raw(n) if n in RAW_TABLES else written[n], n) for n in order]
    written["reconciliation"] = write_table(union_all(shapes), f"{folder}/reconciliation")
    return written


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end load: typed raw tables, then the star schema built from them, all written
    under the job folder.  Returns the row-count reconciliation."""
    folder = job_dir(spark, "build_star_schema", root)
    load_tables_to(read_raw(spark, root, position=True), folder)
    return write_star_schema(spark, folder)["reconciliation"]


def read_csv_exports(spark: SparkSession, exports: str, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The fields of the marketplace's CSV exports: per table a file, or folder of files, ``<exports>/<table>.csv``."""
    return {t: read_csv_fields(spark, f"{exports}/{t}.csv", t) for t in names}


def star_schema_from_csv(spark: SparkSession, exports: str) -> DataFrame:
    """Build the star schema straight from a folder of CSV exports and return the fact.

    Columns are found by header name, and surrogate keys come from each record's
    place after the header, so the tables equal those of ``build_star_schema`` over
    the same rows.  Each file is parsed once, into typed tables.
    """
    folder = job_dir(spark, "star_schema_from_csv", exports)
    load_tables_to(read_csv_exports(spark, exports), folder)
    return write_star_schema(spark, folder)["fact_order_items"]


def fact_by_purchase_month(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact partitioned by purchase month (``YYYY-MM``; null for unmatched
    orders), replacing only the partitions written; report rows per partition."""
    fact = StarSchema(spark, root).fact_order_items().withColumn(
        "purchase_month", month_text("order_purchase_timestamp"))
    path = job_dir(spark, "fact_by_purchase_month", root)
    (fact.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("purchase_month").parquet(path))
    return (spark.read.parquet(path).groupBy("purchase_month")
            .agg(F.count(F.lit(1)).alias("n_rows")))


NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


def _committed_days(spark: SparkSession, log: str) -> dict[str, tuple[int, str]]:
    """Rows and checksum of every committed day."""
    try:
        records = spark.read.schema("day string, n_rows long, checksum string").json(log).collect()
    except AnalysisException:
        return {}
    return {r.day: (r.n_rows, r.checksum) for r in records if r.day is not None}


def _commit_day(spark: SparkSession, log: str, day: str, n_rows: int, checksum: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{log}/day-{day}.json")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    out.write(json.dumps({"day": day, "n_rows": n_rows, "checksum": checksum}).encode())
    out.close()


def _replace_day(stage: DataFrame, target: str, day: str) -> None:
    rows = (stage.where(F.col("purchase_date").isNull()) if day == NULL_DAY
            else stage.where(F.col("purchase_date") == F.lit(day).cast("date")))
    rows.drop("purchase_date").write.mode("overwrite").parquet(f"{target}/purchase_date={day}")


def incremental_fact_load(spark: SparkSession, root: str, concurrent_days: int = 8) -> DataFrame:
    """Load the fact one purchase day at a time, then the rows without a purchase time.

    Each day is its own Spark job that replaces the day's partition of the
    target.  A commit record with the day's row count and checksum follows once
    all earlier days are committed; up to ``concurrent_days`` days are copied at
    once.  A later run loads the days that have no record or whose rows have
    changed since, such as by orders that arrived late.  Returns the loaded fact.
    """
    folder = job_dir(spark, "incremental_fact_load", root)
    staged, target, log = f"{folder}/staged", f"{folder}/fact", f"{folder}/day_commits"
    fact = StarSchema(spark, root).fact_order_items().withColumn(
        "purchase_date", day_text("order_purchase_timestamp"))
    fact.write.mode("overwrite").partitionBy("purchase_date").parquet(staged)
    stage = spark.read.schema(StructType([*fact.schema.fields[:-1], StructField("purchase_date", DateType())])).parquet(staged)
    # One row per calendar day: small enough to collect.
    row_hash = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in fact.columns[:-1]])
    found = {r.day or NULL_DAY: (r.n_rows, r.checksum) for r in
             stage.groupBy(F.col("purchase_date").cast("string").alias("day")).agg(
                 F.count(F.lit(1)).alias("n_rows"),
                 F.sum(row_hash.cast("decimal(20,0)")).cast("string").alias("checksum")).collect()}
    done = _committed_days(spark, log)
    # Days sort before the name of the null partition.  A committed day may have lost all its rows.
    todo = [d for d in sorted({*found, *done}) if found.get(d, (0, "0")) != done.get(d)]
    with ThreadPoolExecutor(max_workers=concurrent_days) as pool:
        for day, _ in zip(todo, pool.map(lambda day: _replace_day(stage, target, day), todo)):
            _commit_day(spark, log, day, *found.get(day, (0, "0")))
    try:
        return spark.read.parquet(target).drop("purchase_date")
    except AnalysisException:
        return fact.limit(0).drop("purchase_date")


def new_surrogate_keys(existing: DataFrame, rows: DataFrame, id_col: str, key_col: str,
                       order: str = POSITION) -> DataFrame:
    """Dimension rows for the ids of ``rows`` that ``existing`` lacks.

    Each new id (null is one id) takes its first row by ``order`` and a key
    above the current maximum, numbered without gaps in order of first
    position.  Existing ids and their keys are left alone.
    """
    first = keep_first(rows, id_col)
    known = existing.select(F.col(id_col).alias("_known"))
    new = first.join(known, F.col(id_col).eqNullSafe(F.col("_known")), "left_anti")
    top = existing.select(F.coalesce(F.max(key_col), F.lit(0))).scalar()
    numbered = global_index(new, [order], "_i").withColumn(key_col, (top + F.col("_i") + 1).cast("bigint"))
    return numbered.select(*existing.columns)


def stable_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Seller keys kept stable across two loads: load 1 is the first half of the
    sellers file, load 2 the whole file.  Load 2 reads the existing dimension and
    appends only the ids it lacks, so rerunning it appends nothing."""
    path = job_dir(spark, "stable_surrogate_keys", root) + "/dim_sellers"
    sellers = read_table(spark, root, "sellers", position=True)
    half = sellers.select((F.count(F.lit(1)) / 2).cast("long")).scalar()
    cols = ["seller_key", "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", POSITION]
    load1 = assign_surrogate_key(keep_first(sellers.where(F.col(POSITION) < half), "seller_id"), "seller_key")
    load1.select(*cols).write.mode("overwrite").parquet(path)
    for _ in range(2):  # load 2, then the same load again: the second run finds nothing new
        existing = spark.read.parquet(path)
        new_surrogate_keys(existing, sellers, "seller_id", "seller_key").write.mode("append").parquet(path)
    return spark.read.parquet(path).drop(POSITION)


def scd2_history(records: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Type 2 address history per person from buyer records and their first purchase time.

    Records are sequenced per person by (time, customer id); a record whose
    address differs from the previous record's (or the first record) opens a
    version, and a version closes when the next one opens.  Sequencing does not
    hold a person's records in one task (see ``sequence_within_group``), and the
    next version is found by an equi-join on (person, version + 1).
    """
    addr = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    dated = (records.join(first_seen, "customer_id")
             .withColumn("_addr", F.struct(*[F.col(c) for c in addr])))
    seq = sequence_within_group(dated, "customer_unique_id", ["valid_time", "customer_id"], previous=["_addr"])
    flagged = seq.withColumn("_new", F.when(F.col("is_first") | ~F.col("prev__addr").eqNullSafe(F.col("_addr")), 1)
                             .otherwise(0))
    versioned = sequence_within_group(flagged.drop("prev__addr", "is_first"), "customer_unique_id",
                                      ["valid_time", "customer_id"], running_sum=["_new"])
    starts = versioned.where(F.col("_new") == 1).select(
        "customer_unique_id", F.col("cum__new").cast("bigint").alias("version"), *addr,
        F.col("valid_time").alias("valid_from"))
    following = starts.select(F.col("customer_unique_id").alias("_p"), (F.col("version") - 1).alias("_v"),
                              F.col("valid_from").alias("valid_to"))
    return (starts.join(following, (F.col("customer_unique_id") == F.col("_p")) & (F.col("version") == F.col("_v")),
                        "left")
            .select("customer_unique_id", "version", *addr, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def scd2_customer_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 slowly changing history of each person's address, by purchase time.

    A version closes when the person's next buyer record has another address.
    Written as the history table.
    """
    star = StarSchema(spark, root)
    first_seen = (star.raw("market_orders").where(F.col("order_purchase_timestamp").isNotNull())
                  .groupBy("customer_id").agg(F.min("order_purchase_timestamp").alias("valid_time")))
    history = scd2_history(star.customer_records(), first_seen)
    return write_table(history, job_dir(spark, "scd2_customer_addresses", root))


def merge_latest(snapshot: DataFrame, batch: DataFrame, key: str, order: str = POSITION) -> DataFrame:
    """Merge a batch into a snapshot: the batch's last row per key replaces the
    snapshot row of that key (null is one key); other snapshot rows stay."""
    latest = keep_last(batch, key, order)
    kept = snapshot.join(latest.select(F.col(key).alias("_k")), F.col(key).eqNullSafe(F.col("_k")), "left_anti")
    return kept.unionByName(latest.select(*snapshot.columns))


def upsert_order_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Order snapshot built from the first half of market_orders, then merged with
    the second half; merging a batch a second time changes nothing."""
    folder = job_dir(spark, "upsert_order_snapshot", root)
    orders = read_table(spark, root, "market_orders", position=True)
    half = orders.select((F.count(F.lit(1)) / 2).cast("long")).scalar()
    batch1, batch2 = orders.where(F.col(POSITION) < half), orders.where(F.col(POSITION) >= half)
    v1 = write_table(keep_last(batch1, "order_id"), f"{folder}/v1")
    v2 = write_table(merge_latest(v1, batch2, "order_id"), f"{folder}/v2")
    return v2.select(*ORDER_COLUMNS)


def ingest_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of every raw table through a CSV export in the marketplace dialect.

    Per table: rows written, rows read back, and read rows equal to a source row
    (as multisets; empty strings and null-token texts come back as null).
    """
    folder = job_dir(spark, "ingest_csv_exports", root)

    def one(table):
        src = read_table(spark, root, table)
        write_csv_export(src, f"{folder}/{table}")
        back = read_csv_export(spark, f"{folder}/{table}", table).drop("_reject_reason")
        # Equal rows of both sides meet in one grouping.
        both = src.select("*", F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
            back.select("*", F.lit(0).alias("_a"), F.lit(1).alias("_b")))
        counts = both.groupBy(*src.columns).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
        return counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for n, name in (
            ("_a", "n_written"), ("_b", "n_read"), (F.least("_a", "_b"), "n_equal"))]).select(F.lit(table).alias("table_name"), "*")

    return union_all(_parallel(one, RAW_TABLES))
