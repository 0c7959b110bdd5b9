"""Business reports over the star schema and the current order rows.

"Current order rows" are the last row per order id in file order (a re-sent
order replaces its earlier row); "person" is the ``customer_unique_id`` of the
order's buyer record, taken first-in-file per ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import (MONEY, MONEY_SUM, days_between, haversine_km, month_text,
                                     parse_timestamp_text, seconds_between)
from tessera.operators.aggregates import exact_quantiles, money_sum
from tessera.operators.joins import left_join
from tessera.operators.windows import sequence_within_group, top_n_per_group
from tessera.plans.warehouse import StarSchema


def _persons_orders(star: StarSchema) -> DataFrame:
    """Current orders with a purchase time, joined to their buyer's person id."""
    orders = star.orders("customer_id", "order_purchase_timestamp").where(F.col("order_purchase_timestamp").isNotNull())
    people = star.customer_records("customer_unique_id")
    return (orders.join(people, "customer_id")
            .where(F.col("customer_unique_id").isNotNull()))


def monthly_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Items, orders and gross merchandise value (price + freight) per purchase month of the fact."""
    fact = (StarSchema(spark, root).fact_order_items("order_id", "order_purchase_timestamp", "price", "freight_value")
            .where(F.col("order_purchase_timestamp").isNotNull()))
    return (fact.groupBy(month_text("order_purchase_timestamp").alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("n_items"), F.count_distinct("order_id").alias("n_orders"),
                 (F.coalesce(F.sum(F.col("price").cast(MONEY)), F.lit(0))
                  + F.coalesce(F.sum(F.col("freight_value").cast(MONEY)), F.lit(0)))
                 .cast(MONEY_SUM).cast("double").alias("gmv")))


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, late deliveries and mean delivery days per customer state."""
    star = StarSchema(spark, root)
    delivered = star.orders("customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                            "order_estimated_delivery_date").where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull())
    states = star.customer_records("customer_state")
    joined = delivered.join(states, "customer_id", "left")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return (joined.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(late).cast("bigint").alias("n_late"),
                 F.avg(days_between("order_purchase_timestamp", "order_delivered_customer_date"))
                 .alias("avg_delivery_days"))
            .select("customer_state", "n_orders", "n_late",
                    (F.col("n_late") / F.col("n_orders")).alias("late_rate"), "avg_delivery_days"))


def review_score_by_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean latest review score by days delivered after (positive) or before the estimate."""
    star = StarSchema(spark, root)
    orders = (star.orders("order_delivered_customer_date", "order_estimated_delivery_date")
              .where(F.col("order_delivered_customer_date").isNotNull()))
    scores = star.latest_review_scores().where(F.col("average_review_score").isNotNull())
    delay = F.date_diff(F.to_date("order_delivered_customer_date"),
                        F.to_date("order_estimated_delivery_date"))
    return (orders.join(scores, "order_id")
            .select(F.greatest(F.lit(-20), F.least(F.lit(20), delay)).cast("int").alias("delay_days"),
                    "average_review_score")
            .groupBy("delay_days").agg(F.count(F.lit(1)).alias("n_orders"),
                                       F.avg("average_review_score").alias("avg_score")))


def top_sellers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten sellers with the highest item revenue (ties by seller id)."""
    items = StarSchema(spark, root).raw("order_items").where(F.col("seller_id").isNotNull())
    per_seller = items.groupBy("seller_id").agg(
        money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"))
    order = [F.col("revenue").desc_nulls_last(), F.col("seller_id")]
    top = per_seller.orderBy(*order).limit(10)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "seller_id", "revenue", "n_items", "n_orders")


def _fact_with_category(star: StarSchema, *columns: str) -> DataFrame:
    """``columns`` of the fact and the category of its product's dimension row."""
    return left_join(star.fact_order_items("product_id", *columns), star.product_categories(), "product_id", null_safe=True)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Items, revenue and mean price per (English) product category of the fact."""
    fact = _fact_with_category(StarSchema(spark, root), "price")
    return fact.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("n_items"), money_sum("price").alias("revenue"),
        F.avg("price").alias("avg_price"))


def seller_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Items and revenue per seller and purchase month (one seller carries a large share)."""
    return _seller_monthly(StarSchema(spark, root))


def _seller_monthly(star: StarSchema) -> DataFrame:
    items = star.raw("order_items").where(F.col("seller_id").isNotNull()).select("order_id", "seller_id", "price")
    months = star.orders("order_purchase_timestamp").select(
        "order_id", month_text("order_purchase_timestamp").alias("purchase_month"))
    return (items.join(months, "order_id")
            .groupBy("seller_id", "purchase_month")
            .agg(F.count(F.lit(1)).alias("n_items"), money_sum("price").alias("revenue")))


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """How many persons placed exactly n distinct orders, for each n."""
    star = StarSchema(spark, root)
    owned = (star.raw("market_orders").where(F.col("order_id").isNotNull())
             .select("order_id", "customer_id").distinct()
             .join(star.customer_records("customer_unique_id"), "customer_id"))
    per_person = owned.groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("n_orders"))
    return per_person.groupBy("n_orders").agg(F.count(F.lit(1)).alias("n_persons"))


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Payment count, value and value share per payment type and purchase month."""
    star = StarSchema(spark, root)
    months = star.orders("order_purchase_timestamp").select(
        "order_id", month_text("order_purchase_timestamp").alias("purchase_month"))
    per_type = (star.raw("order_payments").join(months, "order_id")
                .groupBy("purchase_month", "payment_type")
                .agg(F.count(F.lit(1)).alias("n_payments"),
                     F.coalesce(F.sum(F.col("payment_value").cast(MONEY)), F.lit(0)).cast(MONEY_SUM)
                     .alias("_total")))
    month_total = F.sum("_total").over(Window.partitionBy("purchase_month"))
    return per_type.select(
        "purchase_month", "payment_type", "n_payments", F.col("_total").cast("double").alias("total_value"),
        (F.col("_total").cast("double") / F.when(month_total != 0, month_total.cast("double")))
        .alias("value_share"))


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status and how many reached approval, carrier hand-over and delivery."""
    orders = StarSchema(spark, root).orders("order_status", "order_approved_at", "order_delivered_carrier_date",
                                            "order_delivered_customer_date")
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("order_approved_at").alias("n_approved"),
        F.count("order_delivered_carrier_date").alias("n_handed_over"),
        F.count("order_delivered_customer_date").alias("n_delivered"))


def _fact_with_places(star: StarSchema, *columns: str) -> DataFrame:
    """``columns`` of the fact with the states and coordinates of its customer's and seller's dimension rows."""
    fact = star.fact_order_items("customer_id", "seller_id", *columns)
    for dim, name in ((star.dim_customers(), "customer"), (star.dim_sellers(), "seller")):
        places = dim.select(f"{name}_id", f"{name}_state", F.col("lat").alias(f"{name[0]}_lat"), F.col("lng").alias(f"{name[0]}_lng"))
        fact = left_join(fact, places, f"{name}_id", null_safe=True)
    return fact


def customer_seller_distance(spark: SparkSession, root: str) -> DataFrame:
    """Mean great-circle distance between customer and seller per pair of states."""
    star = StarSchema(spark, root)
    fact = _fact_with_places(star)
    dist = haversine_km("c_lat", "c_lng", "s_lat", "s_lng")
    return (fact.select("seller_state", "customer_state", dist.alias("d"))
            .groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("n_items"), F.count("d").alias("n_with_distance"),
                 F.avg("d").alias("avg_distance_km")))


def approx_distinct_persons_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying persons per purchase month (HyperLogLog++, about 1% error)."""
    po = _persons_orders(StarSchema(spark, root))
    return (po.groupBy(month_text("order_purchase_timestamp").alias("purchase_month"))
            .agg(F.approx_count_distinct("customer_unique_id", 0.01).cast("double").alias("n_persons_est")))


def _items_with_category(star: StarSchema) -> DataFrame:
    return star.raw("order_items").join(star.product_categories(), "product_id")


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles per (English) category, with exact item counts."""
    items = _items_with_category(StarSchema(spark, root)).where(F.col("price").isNotNull())
    return (items.groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.percentile_approx("price", [0.25, 0.5, 0.75], 10000).alias("_q"))
            .select("product_category_name", "n_items", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def approx_heavy_hitter_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers holding at least 1% of all item rows, by a sketch of fixed size in one scan.

    At most a hundred sellers can hold that much.
    """
    items = StarSchema(spark, root).raw("order_items")
    sketch = items.agg(F.count(F.lit(1)).cast("double").alias("total"),
                       F.expr("approx_top_k(seller_id, 100, 10000)").alias("top"))
    return (sketch.select("total", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("seller_id"), F.col("t.count").cast("double").alias("n_items_est"),
                    (F.col("t.count") / F.col("total")).alias("share_est"))
            .where("seller_id IS NOT NULL AND share_est >= 0.01"))


def _month_index(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Persons of each first-purchase-month cohort buying again n months later."""
    po = _persons_orders(StarSchema(spark, root))
    active = po.select("customer_unique_id", _month_index("order_purchase_timestamp").alias("m")).distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("m").alias("c"))
    cohorts = active.join(first, "customer_unique_id")
    out = cohorts.groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_persons"))
    cohort_month = F.format_string("%04d-%02d", F.floor((F.col("c") - 1) / 12).cast("int"),
                                   ((F.col("c") - 1) % 12 + 1).cast("int"))
    return out.select(cohort_month.alias("cohort_month"), "months_since", "n_persons")


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency (days before the last purchase in the data), frequency and monetary value per person."""
    star = StarSchema(spark, root)
    po = _persons_orders(star)
    reference = po.select(F.max("order_purchase_timestamp")).scalar()
    paid = star.payments_agg().select("order_id", "total_payment_value")
    per_order = po.select("customer_unique_id", "order_id", "order_purchase_timestamp").join(
        paid, "order_id", "left")
    return (per_order.groupBy("customer_unique_id")
            .agg(F.max("order_purchase_timestamp").alias("_last"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.coalesce(money_sum("total_payment_value"), F.lit(0.0)).alias("monetary"))
            .select("customer_unique_id", days_between(F.col("_last"), reference).alias("recency_days"),
                    "frequency", "monetary"))


def category_pairs_in_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders containing each unordered pair of distinct (English) categories.

    Orders are first reduced to their sorted category sets and identical sets
    are counted together, so pairs are generated once per distinct set (bounded
    by the categories of one order), not once per order.
    """
    items = (_items_with_category(StarSchema(spark, root))
             .where(F.col("order_id").isNotNull() & F.col("product_category_name").isNotNull()))
    sets = items.groupBy("order_id").agg(F.array_sort(F.collect_set("product_category_name")).alias("s"))
    weighted = (sets.where(F.size("s") > 1).groupBy("s").agg(F.count(F.lit(1)).alias("w")))
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("s") - 1),
        lambda i: F.transform(F.slice("s", i + 1, F.size("s")),
                              lambda b: F.struct(F.element_at("s", i).alias("a"), b.alias("b")))))
    return (weighted.select(F.explode(pairs).alias("p"), "w")
            .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
            .agg(F.sum("w").cast("bigint").alias("n_orders")))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The five products with most item rows in each (English) category."""
    items = _items_with_category(StarSchema(spark, root))
    per_product = items.groupBy("product_category_name", "product_id").agg(
        F.count(F.lit(1)).alias("n_items"), money_sum("price").alias("revenue"))
    top = top_n_per_group(per_product, ["product_category_name"],
                          [F.col("n_items").desc(), F.col("revenue").desc_nulls_last(), F.col("product_id")], 5)
    return top.select("product_category_name", "rank", "product_id", "n_items", "revenue")


def monthly_seller_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top three sellers by revenue per purchase month, with last month's rank."""
    sales = _seller_monthly(StarSchema(spark, root))
    w = Window.partitionBy("purchase_month").orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id"))
    ranked = sales.select("purchase_month", "seller_id", "revenue",
                          F.row_number().over(w).alias("rank"),
                          _month_index(F.to_date(F.concat("purchase_month", F.lit("-01")))).alias("_m"))
    previous = ranked.select("seller_id", (F.col("_m") + 1).alias("_m"), F.col("rank").alias("previous_rank"))
    return (ranked.where(F.col("rank") <= 3).join(previous, ["seller_id", "_m"], "left")
            .select("purchase_month", "rank", "seller_id", "revenue", "previous_rank"))


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    """For each order of a returning person, the days since that person's previous order.

    Orders are sequenced per person without holding a person's orders in one
    task (see ``sequence_within_group``), so one very active buyer does not
    skew the job.
    """
    po = _persons_orders(StarSchema(spark, root)).select("customer_unique_id", "order_id", "order_purchase_timestamp")
    seq = sequence_within_group(po, "customer_unique_id", ["order_purchase_timestamp", "order_id"],
                                previous=["order_id", "order_purchase_timestamp"])
    return (seq.where(F.col("prev_order_id").isNotNull())
            .select("customer_unique_id", "order_id", F.col("prev_order_id").alias("previous_order_id"),
                    days_between("prev_order_purchase_timestamp", "order_purchase_timestamp").alias("gap_days")))


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Freight / (price + freight) per (English) category and customer state."""
    star = StarSchema(spark, root)
    fact = (_fact_with_category(star, "customer_id", "price", "freight_value")
            .where(F.col("price").isNotNull() & F.col("freight_value").isNotNull()))
    fact = left_join(fact, star.customer_records("customer_state"), "customer_id", null_safe=True)
    agg = fact.groupBy("product_category_name", "customer_state").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(F.col("price").cast(MONEY)).alias("_p"),
        F.sum(F.col("freight_value").cast(MONEY)).alias("_f"))
    denom = (F.col("_p") + F.col("_f"))
    return agg.select("product_category_name", "customer_state", "n_items",
                      (F.col("_f").cast("double") / F.when(denom != 0, denom.cast("double"))).alias("freight_share"))


def installments_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Payment counts and mean value per payment type and instalment count."""
    pay = StarSchema(spark, root).raw("order_payments")
    return pay.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("n_payments"), F.avg("payment_value").alias("avg_value"))


def order_summary_frame(star: StarSchema) -> DataFrame:
    items = (star.raw("order_items").where(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(
                 F.count(F.lit(1)).alias("_n"),
                 (F.coalesce(F.sum(F.col("price").cast(MONEY)), F.lit(0))
                  + F.coalesce(F.sum(F.col("freight_value").cast(MONEY)), F.lit(0)))
                 .cast(MONEY_SUM).cast("double").alias("items_total")))
    orders = star.orders()
    joined = (orders.join(items, "order_id", "left").join(star.payments_agg(), "order_id", "left")
              .join(star.latest_review_scores(), "order_id", "left"))
    delivered = F.col("order_delivered_customer_date")
    return joined.select(
        "order_id", "order_status", "order_purchase_timestamp",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_items"), "items_total",
        "total_payment_value", "payment_installments", "average_review_score",
        days_between("order_purchase_timestamp", delivered).alias("delivery_days"),
        F.when(delivered.isNotNull(), delivered > F.col("order_estimated_delivery_date")).alias("is_late"))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per current order: items, totals, payments, latest score, delivery time.

    Written as the order summary table.
    """
    from tessera.session import job_dir
    from tessera.sources.sinks import write_table
    return write_table(order_summary_frame(StarSchema(spark, root)), job_dir(spark, "order_summary", root))


def seller_shipping_sla(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: items handed to the carrier after the item's shipping limit."""
    star = StarSchema(spark, root)
    carrier = star.orders("order_delivered_carrier_date").where(F.col("order_delivered_carrier_date").isNotNull())
    items = star.raw("order_items").where(F.col("seller_id").isNotNull()).join(carrier, "order_id")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return (items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n_items"),
                                           F.count_if(late).cast("bigint").alias("n_late"))
            .withColumn("late_rate", F.col("n_late") / F.col("n_items")))


def approval_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of purchase-to-approval hours per purchase month."""
    orders = StarSchema(spark, root).orders("order_approved_at", "order_purchase_timestamp").where(
        F.col("order_approved_at").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    lags = orders.select(month_text("order_purchase_timestamp").alias("purchase_month"),
                         (seconds_between("order_purchase_timestamp", "order_approved_at") / 3600.0)
                         .alias("lag_hours"))
    q = exact_quantiles(lags, "lag_hours", [0.5, 0.9], ["purchase_month"], names=["p50_hours", "p90_hours"])
    return q.select("purchase_month", F.col("n").alias("n_orders"), "p50_hours", "p90_hours")


def seller_delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: orders sold into, how many were delivered and delivered late
    against the estimate, and the mean latest review score of those orders.

    An order counts once per seller however many of its items the seller sold.
    """
    star = StarSchema(spark, root)
    sold = (star.raw("order_items").where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
            .select("seller_id", "order_id").distinct())
    orders = star.orders("order_delivered_customer_date", "order_estimated_delivery_date").select(
        "order_id", F.col("order_delivered_customer_date").isNotNull().alias("_delivered"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"))
    scored = sold.join(orders, "order_id").join(star.latest_review_scores(), "order_id", "left")
    return (scored.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if("_delivered").cast("bigint").alias("n_delivered"),
                 F.count_if(F.coalesce("_late", F.lit(False))).cast("bigint").alias("n_late"),
                 F.avg("average_review_score").alias("avg_review_score"))
            .withColumn("late_rate", F.when(F.col("n_delivered") > 0, F.col("n_late") / F.col("n_delivered"))))


def category_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue per (English) category and purchase month of the fact, with the
    change from the category's previous calendar month (null when it had no sales then)."""
    star = StarSchema(spark, root)
    fact = _fact_with_category(star, "order_purchase_timestamp", "price").where(F.col("order_purchase_timestamp").isNotNull())
    monthly = (fact.groupBy("product_category_name", month_text("order_purchase_timestamp").alias("purchase_month"))
               .agg(F.count(F.lit(1)).alias("n_items"), money_sum("price").alias("revenue")))
    m = _month_index(F.to_date(F.concat("purchase_month", F.lit("-01"))))
    with_index = monthly.withColumn("_m", m)
    previous = with_index.select(F.col("product_category_name").alias("_c"), (F.col("_m") + 1).alias("_pm"),
                                 F.col("revenue").alias("_prev"))
    joined = with_index.join(previous, F.col("product_category_name").eqNullSafe(F.col("_c"))
                             & (F.col("_m") == F.col("_pm")), "left")
    return joined.select("product_category_name", "purchase_month", "n_items", "revenue",
                         (F.col("revenue") - F.col("_prev")).alias("revenue_change"))


def review_response_hours(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of hours from review creation to answer, per
    creation month (rows with both dates parsed; repeats counted; negative lags kept)."""
    r = StarSchema(spark, root).raw("order_reviews").select(
        parse_timestamp_text("review_creation_date").alias("_c"),
        parse_timestamp_text("review_answer_timestamp").alias("_a"))
    lags = r.where(F.col("_c").isNotNull() & F.col("_a").isNotNull()).select(
        month_text("_c").alias("creation_month"), (seconds_between("_c", "_a") / 3600.0).alias("hours"))
    q = exact_quantiles(lags, "hours", [0.5, 0.9], ["creation_month"], names=["p50_hours", "p90_hours"])
    return q.select("creation_month", F.col("n").alias("n_reviews"), "p50_hours", "p90_hours")


def freight_by_distance_band(spark: SparkSession, root: str, band_km: float = 250.0) -> DataFrame:
    """Items, mean freight and freight share per band of customer-seller distance.

    Fact rows with non-null price and freight whose customer and seller both
    have coordinates; band = floor(distance / band_km) * band_km (its lower
    bound in km).  Freight share = sum of freight / (sum of price + sum of freight).
    """
    star = StarSchema(spark, root)
    fact = _fact_with_places(star, "price", "freight_value").where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    dist = haversine_km("c_lat", "c_lng", "s_lat", "s_lng")
    banded = fact.where(dist.isNotNull()).select(
        (F.floor(dist / F.lit(band_km)) * F.lit(band_km)).cast("double").alias("distance_band_km"),
        "price", "freight_value")
    agg = banded.groupBy("distance_band_km").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("freight_value").alias("avg_freight"),
        F.sum(F.col("price").cast(MONEY)).alias("_p"), F.sum(F.col("freight_value").cast(MONEY)).alias("_f"))
    denom = F.col("_p") + F.col("_f")
    return agg.select("distance_band_km", "n_items", "avg_freight",
                      (F.col("_f").cast("double") / F.when(denom != 0, denom.cast("double"))).alias("freight_share"))


def repeat_purchase_by_first_review(spark: SparkSession, root: str) -> DataFrame:
    """Share of persons who order again, by the latest review score of their first order.

    A person's first order is their earliest purchase (ties by order id); its
    average latest review score is rounded to a whole score (null when the
    order has no score).  One row per first_score: n_persons, n_returning
    (persons with at least two orders) and repeat_rate.
    """
    star = StarSchema(spark, root)
    po = _persons_orders(star)
    per_person = po.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchase_timestamp", "order_id")).alias("_first"),
        F.count_distinct("order_id").alias("_n"))
    scored = per_person.select("customer_unique_id", F.col("_first.order_id").alias("order_id"), "_n").join(
        star.latest_review_scores(), "order_id", "left")
    return (scored.groupBy(F.round("average_review_score").cast("int").alias("first_score"))
            .agg(F.count(F.lit(1)).alias("n_persons"), F.count_if(F.col("_n") >= 2).cast("bigint").alias("n_returning"))
            .withColumn("repeat_rate", F.col("n_returning") / F.col("n_persons")))


def seller_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Sellers by the month of their first sale, and how many sell again in each later month.

    A seller sells in a month when one of its item rows belongs to a current
    order purchased that month.  One row per (cohort_month, months_since):
    n_sellers, the sellers of that cohort with a sale that month.
    """
    star = StarSchema(spark, root)
    items = star.raw("order_items").where(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
    months = star.orders("order_purchase_timestamp").where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", _month_index("order_purchase_timestamp").alias("m"))
    active = items.join(months, "order_id").select("seller_id", "m").distinct()
    first = active.groupBy("seller_id").agg(F.min("m").alias("c"))
    out = active.join(first, "seller_id").groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_sellers"))
    cohort_month = F.format_string("%04d-%02d", F.floor((F.col("c") - 1) / 12).cast("int"),
                                   ((F.col("c") - 1) % 12 + 1).cast("int"))
    return out.select(cohort_month.alias("cohort_month"), "months_since", "n_sellers")
