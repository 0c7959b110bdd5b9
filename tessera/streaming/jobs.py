"""Streaming jobs over the raw marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import MONEY, MONEY_SUM, micros_to_ntz, ntz_to_micros, parse_timestamp_text
from tessera.operators.dedup import keep_last
from tessera.operators.profiling import union_all
from tessera.plans.warehouse import ITEM_COLUMNS, ORDER_COLUMNS, StarSchema, fact_order_items
from tessera.schemas import raw_schema
from tessera.session import job_dir
from tessera.sources.sinks import VersionedTable, write_table




def stream_table(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Read raw table ``table`` under folder ``source`` as a file stream.

    The table may be one file (``<name>.parquet``) or a folder of part files;
    a one-character glob lets the file source accept either.  Each file's rows
    keep their position (``_metadata.row_index``) and file path.
    """
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(f"{source.rstrip('/')}/{table}.parque[t]")
    return df.withColumn("_order", F.struct(F.col("_metadata.file_path").alias("f"),
                                            F.col("_metadata.row_index").alias("r")))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def upsert_by_key(table: VersionedTable, keys: list[str]):
    """foreachBatch function: replace the rows of the batch's keys (null-safe) in ``table``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        prev = table.latest_version(before=batch_id)
        if prev is None:
            merged = batch
        else:
            base = table.read(prev).drop("v")
            cond = None
            for k in keys:
                term = F.col(k).eqNullSafe(F.col(f"_n_{k}"))
                cond = term if cond is None else cond & term
            incoming = batch.select(*[F.col(k).alias(f"_n_{k}") for k in keys])
            merged = base.join(incoming, cond, "left_anti").unionByName(batch)
        table.write(merged, batch_id)
    return apply


def _result(table: VersionedTable, columns: list[str]) -> DataFrame:
    current = table.current()
    if current is None:
        raise RuntimeError(f"stream produced no batches into {table.path}")
    return current.select(*columns)


def stream_payment_totals(spark: SparkSession, root: str, source: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Running per-order payment totals (exact sum, 0 when all null) and largest
    instalment count over order_payments read as a stream."""
    folder = job_dir(spark, "stream_payment_totals", source or root)
    pays = stream_table(spark, source or root, "order_payments", files_per_batch)
    agg = (pays.where(F.col("order_id").isNotNull()).groupBy("order_id")
           .agg(F.coalesce(F.sum(F.col("payment_value").cast(MONEY)), F.lit(0)).cast(MONEY_SUM)
                .cast("double").alias("total_payment_value"),
                F.max("payment_installments").alias("payment_installments")))
    table = VersionedTable(spark, f"{folder}/table")
    _run(agg.writeStream.outputMode("update").foreachBatch(upsert_by_key(table, ["order_id"])),
         f"{folder}/checkpoint")
    return _result(table, ["order_id", "total_payment_value", "payment_installments"])


def latest_sets(scores: DataFrame) -> DataFrame:
    """Per ``order_id`` the latest time ``t``, and ``total`` and ``n`` of all rows at that time.

    Rows are partial results of the same form, so results can be merged again.
    """
    at_once = scores.groupBy("order_id", "t").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return (at_once.groupBy("order_id").agg(F.max(F.struct("t", "total", "n")).alias("_set"))
            .select("order_id", "_set.*"))


def stream_latest_review_scores(spark: SparkSession, root: str, source: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Per-order mean score of the latest reviews, kept current as reviews stream in
    (a follow-up with a newer answer time replaces the earlier set, one at the same time joins it).

    Each micro-batch is merged with the table version before it, so a replayed batch
    counts once.
    """
    folder = job_dir(spark, "stream_latest_review_scores", source or root)
    reviews = stream_table(spark, source or root, "order_reviews", files_per_batch)
    score = F.col("review_score").cast("double")
    rows = (reviews.select("order_id", ntz_to_micros(parse_timestamp_text("review_answer_timestamp")).alias("t"),
                           F.coalesce(score, F.lit(0.0)).alias("total"), score.isNotNull().cast("long").alias("n"))
            .where("order_id IS NOT NULL AND t IS NOT NULL"))
    table = VersionedTable(spark, f"{folder}/latest_sets")

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = table.latest_version(before=batch_id)
        known = [] if before is None else [table.read(before).select(batch.columns)]
        table.write(latest_sets(union_all([batch, *known])), batch_id)

    _run(rows.writeStream.foreachBatch(apply), f"{folder}/checkpoint_latest_sets")
    return _result(table, ["order_id", "total", "n"]).select(
        "order_id", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("average_review_score"))


def stream_fact_order_items(spark: SparkSession, root: str, source: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Order items read as a stream, enriched against snapshots of every other table
    taken before the stream starts; rows are appended to the fact table."""
    folder = job_dir(spark, "stream_fact_order_items", source or root)
    star = StarSchema(spark, root)
    snaps = {name: write_table(df, f"{folder}/snapshots/{name}") for name, df in {
        "orders": star.raw("market_orders"), "dim_customers": star.dim_customers(),
        "dim_sellers": star.dim_sellers(), "dim_products": star.dim_products(),
        "payments_agg": star.payments_agg(), "latest_review_scores": star.latest_review_scores()}.items()}
    items = stream_table(spark, source or root, "order_items", files_per_batch).select(*ITEM_COLUMNS)
    fact = fact_order_items(items, snaps["orders"], snaps["dim_customers"], snaps["dim_sellers"],
                            snaps["dim_products"], snaps["payments_agg"], snaps["latest_review_scores"])
    _run(fact.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/fact"),
         f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/fact")


def stream_daily_order_volume(spark: SparkSession, root: str, source: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Rows and distinct orders per purchase day from market_orders read as a stream.

    Two streaming queries share the source: one counts rows per day, the other
    de-duplicates (day, order id) in the state store and counts them.  Late rows
    are never dropped.
    """
    src = source or root
    folder = job_dir(spark, "stream_daily_order_volume", src)
    day = F.to_date("order_purchase_timestamp").alias("purchase_date")
    rows = stream_table(spark, src, "market_orders", files_per_batch).select(day, "order_id")
    by_rows = rows.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("n_rows"))
    by_orders = (rows.where(F.col("order_id").isNotNull()).dropDuplicates(["purchase_date", "order_id"])
                 .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("n_orders")))
    t_rows = VersionedTable(spark, f"{folder}/rows")
    t_orders = VersionedTable(spark, f"{folder}/orders")
    _run(by_rows.writeStream.outputMode("update").foreachBatch(upsert_by_key(t_rows, ["purchase_date"])),
         f"{folder}/checkpoint_rows")
    _run(by_orders.writeStream.outputMode("update").foreachBatch(upsert_by_key(t_orders, ["purchase_date"])),
         f"{folder}/checkpoint_orders")
    counted = _result(t_rows, ["purchase_date", "n_rows"])
    orders = t_orders.current()
    if orders is None:
        return counted.withColumn("n_orders", F.lit(0).cast("bigint"))
    return (counted.join(orders.select(F.col("purchase_date").alias("_d"), "n_orders"),
                         F.col("purchase_date").eqNullSafe(F.col("_d")), "left")
            .select("purchase_date", "n_rows", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders")))


def stream_order_snapshot(spark: SparkSession, root: str, source: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Current snapshot of each order while market_orders streams in: each micro-batch's
    last row per order id (file order) replaces the stored row; null is one id."""
    src = source or root
    folder = job_dir(spark, "stream_order_snapshot", src)
    orders = stream_table(spark, src, "market_orders", files_per_batch)
    table = VersionedTable(spark, f"{folder}/table")
    upsert = upsert_by_key(table, ["order_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(keep_last(batch.select(*ORDER_COLUMNS, "_order"), "order_id", "_order").drop("_order"), batch_id)

    _run(orders.writeStream.foreachBatch(apply), f"{folder}/checkpoint")
    return _result(table, ORDER_COLUMNS)


def stream_hourly_orders_watermarked(spark: SparkSession, root: str, source: str | None = None,
                                     files_per_batch: int | None = None) -> DataFrame:
    """Hourly order-row counts by purchase time from market_orders read as a stream.

    The watermark trails the latest purchase time seen by one day; rows older
    than the watermark when they arrive are dropped.  An hour's count is replaced
    whenever it grows, so hours still open when the stream ends are included.  Purchase times are wall-clock times, so
    they are mapped to instants by microsecond arithmetic (no session time zone)
    and hours are reported back as wall-clock times.
    """
    src = source or root
    folder = job_dir(spark, "stream_hourly_orders_watermarked", src)
    events = stream_table(spark, src, "market_orders", files_per_batch).select(
        F.timestamp_micros(ntz_to_micros("order_purchase_timestamp"))
        .alias("event_time"))
    hourly = (events.withWatermark("event_time", "1 day").groupBy(F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("n_orders")))

    def wall(c):
        return micros_to_ntz(F.unix_micros(c))

    out = hourly.select(wall(F.col("window.start")).alias("hour_start"),
                        wall(F.col("window.end")).alias("hour_end"), "n_orders")
    table = VersionedTable(spark, f"{folder}/open_hours")
    _run(out.writeStream.outputMode("update").foreachBatch(upsert_by_key(table, ["hour_start"])),
         f"{folder}/checkpoint_open_hours")
    return _result(table, ["hour_start", "hour_end", "n_orders"])
