"""Reports on single orders and on the work that is open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import cents
from tessera.operators.dedup import distinct_rows
from tessera.plans.warehouse import StarSchema


def _whole_cents(money: Column) -> Column:
    return (cents(money) * 100).cast("decimal(19,0)")


def item_payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Split each order's payments over its items in proportion to price plus freight.

    Shares are whole cents that sum to the order's total: each is rounded down, and
    the cents left over go to the items with the largest fractions cut off, ties to
    the lower item id.  Items of no value share equally.  Repeated item rows count
    once.  Items of orders without payments have a null ``paid_value``; payments of
    orders without items make up a row of their own.
    """
    star = StarSchema(spark, root)
    items = distinct_rows(star.raw("order_items")).select(
        "order_id", "order_item_id", "product_id", "seller_id",
        (cents(F.coalesce("price", F.lit(0.0))) + cents(F.coalesce("freight_value", F.lit(0.0)))).alias("item_value"))
    paid = star.payments_agg().select("order_id", _whole_cents(F.col("total_payment_value")).alias("_total"))
    value = (F.col("item_value") * 100).cast("decimal(19,0)")
    # An order has few items.  Rows without an order id have no payments to split and stay out of the windows.
    order = Window.partitionBy("order_id")
    weighed = (items.where("order_id IS NOT NULL").withColumn("_sum", F.sum(value).over(order))
               .withColumn("_weight", F.when(F.col("_sum") == 0, F.lit(1)).otherwise(value).cast("decimal(19,0)"))
               .withColumn("_sum", F.when(F.col("_sum") == 0, F.count(F.lit(1)).over(order)).otherwise(F.col("_sum")).cast("decimal(19,0)")))
    exact = F.col("_total") * F.col("_weight")
    split = (weighed.join(paid, "order_id", "full")
             .withColumn("_cut", F.pmod(exact, F.col("_sum")))
             .withColumn("_share", F.call_function("div", exact - F.col("_cut"), F.col("_sum")))
             .withColumn("_left", F.col("_total") - F.sum("_share").over(order))
             .withColumn("_place", F.row_number().over(order.orderBy(F.desc("_cut"), "order_item_id"))))
    share = F.when(F.col("_sum").isNull(), F.col("_total")).otherwise(
        F.col("_share") + F.when(F.col("_place") <= F.col("_left"), 1).otherwise(0))
    done = split.withColumn("paid_value", (share.cast("decimal(19,0)") / 100).cast("decimal(21,2)").cast("double"))
    unkeyed = items.where("order_id IS NULL").withColumn("paid_value", F.lit(None).cast("double"))
    columns = ["order_id", "order_item_id", "product_id", "seller_id", F.col("item_value").cast("double").alias("item_value"), "paid_value"]
    return done.select(*columns).unionByName(unkeyed.select(*columns))


STATES = ("n_awaiting_approval", "n_awaiting_carrier", "n_in_transit", "n_delivered")


def backlog_by_day(orders: DataFrame) -> DataFrame:
    """Per calendar day how many of ``orders`` (one row each) stood in which state at its end, and how many were overdue.

    Each order enters and leaves a state on at most one day.  These changes are
    summed per day and then day by day, so the work grows with the orders, not with
    orders times days.
    """
    bought = F.col("order_purchase_timestamp").cast("date")
    never = F.lit("9999-12-31").cast("date")

    def day(column: str) -> Column:
        """The first day at whose end the event has happened and the order exists."""
        return F.greatest(bought, F.coalesce(F.col(column).cast("date"), never))

    delivered = day("order_delivered_customer_date")
    handed = F.least(day("order_delivered_carrier_date"), delivered)
    approved = F.least(day("order_approved_at"), handed)
    # Each state lasts from one day to another; equal days mean that it was passed over.
    spans = [("n_awaiting_approval", bought, approved), ("n_awaiting_carrier", approved, handed),
             ("n_in_transit", handed, delivered), ("n_delivered", delivered, never),
             ("n_overdue", F.least(day("order_estimated_delivery_date"), delivered), delivered)]
    steps = F.array(*[F.struct(F.lit(state).alias("state"), at.alias("day"), F.lit(n).alias("n"))
                      for state, start, end in spans for at, n in ((start, 1), (end, -1))])
    names = [*STATES, "n_overdue"]
    changes = (orders.where("order_purchase_timestamp IS NOT NULL").select(F.explode(steps).alias("s")).select("s.*")
               .groupBy("day").agg(*[F.sum(F.when(F.col("state") == n, F.col("n")).otherwise(0)).alias(n) for n in names]))
    calendar = (orders.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    # One row per calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, "day", "left").select(
        "day", *[F.sum(F.coalesce(n, F.lit(0))).over(so_far).alias(n) for n in names])


def order_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """For every calendar day, how many orders were waiting for approval, hand-over or delivery at its end, and how many were overdue.

    Orders whose end is unknown are left out: canceled and unavailable ones, and
    delivered ones without a delivery time.
    """
    known = (~F.col("order_status").isin("canceled", "unavailable")
             & ((F.col("order_status") != "delivered") | F.col("order_delivered_customer_date").isNotNull()))
    return backlog_by_day(StarSchema(spark, root).orders().where(known))
