"""Totals of the star schema over every combination of its main dimensions."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import MONEY, MONEY_SUM, month_text
from tessera.operators.joins import left_join
from tessera.plans.warehouse import StarSchema
from tessera.session import job_dir, materialize
from tessera.sources.sinks import write_table

DIMENSIONS = ["purchase_month", "customer_state", "seller_state", "product_category_name"]


def _subsets(dimensions: list[str]) -> list[tuple[str, ...]]:
    return [s for n in range(len(dimensions), -1, -1) for s in combinations(dimensions, n)]


def subtotal_rows(df: DataFrame, dimensions: list[str], only: dict[tuple[str, ...], Column] | None = None) -> DataFrame:
    """Each row once per subset of ``dimensions``, which ``grouped_by`` names; the others are null.

    With ``only``, a row is left out of the subsets whose condition it does not meet.
    """
    types = {d: df.schema[d].dataType for d in dimensions}
    keys = F.explode(F.array(*[
        F.struct(F.lit(",".join(s)).alias("grouped_by"), *[(F.col(d) if d in s else F.lit(None).cast(types[d])).alias(d) for d in dimensions],
                 (only[s] if only else F.lit(True)).alias("_met"))
        for s in _subsets(dimensions)]))
    others = [c for c in df.columns if c not in dimensions]
    return df.select(*others, keys.alias("_keys")).select("_keys.*", *others).where("_met").drop("_met")


def sort_orders(dimensions: list[str]) -> list[tuple[str, ...]]:
    """A few orders of ``dimensions``, so that each subset of them stands at the start of one."""
    orders: list[tuple[str, ...]] = []
    left = {frozenset(s) for s in _subsets(dimensions)}
    for subset in reversed(_subsets(dimensions)):
        if frozenset(subset) in left:
            order = subset
            while len(order) < len(dimensions):
                longer = [(*order, d) for d in dimensions if d not in order]
                order = next((o for o in longer if frozenset(o) in left), longer[0])
            orders.append(order)
            left -= {frozenset(order[:n]) for n in range(len(order) + 1)}
    return orders


def distinct_per_subtotal(df: DataFrame, dimensions: list[str], column: str, name: str) -> DataFrame:
    """How many distinct non-null values of ``column`` each subtotal of ``df`` covers.

    A value's combinations are brought together once and sorted in a few orders.  Where
    the leading dimensions change, the value enters another subtotal of these dimensions.
    So each row knows which subtotals it adds one to, and no values are kept per subtotal.
    """
    # Distinct first: a value that stands in a large share of the rows has few combinations.
    rows = df.where(F.col(column).isNotNull()).select(*dimensions, column).distinct().repartition(column)
    enters: dict[tuple[str, ...], Column] = {}
    for i, order in enumerate(sort_orders(dimensions)):
        before = f"_before{i}"
        rows = rows.withColumn(before, F.lag(F.struct(*order)).over(Window.partitionBy(column).orderBy(*order)))
        for subset in _subsets(dimensions):
            if set(subset) == set(order[:len(subset)]):
                enters[subset] = reduce(or_, [~F.col(d).eqNullSafe(F.col(f"{before}.{d}")) for d in subset], F.col(before).isNull())
    each = subtotal_rows(rows, dimensions, enters)
    return each.groupBy("grouped_by", *dimensions).agg(F.count(F.lit(1)).alias(name))


def cube(rows: DataFrame, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """Items, orders, persons and merchandise value of ``rows`` for all subsets of ``dimensions``."""
    keys = ["grouped_by", *dimensions]
    value = F.coalesce(F.col("price").cast(MONEY), F.lit(0)) + F.coalesce(F.col("freight_value").cast(MONEY), F.lit(0))
    # Sums of the finest groups make up all others; distinct counts don't add up and are taken from the rows.
    finest = rows.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).cast(MONEY_SUM).alias("_value"))
    totals = subtotal_rows(finest, dimensions).groupBy(*keys).agg(
        F.sum("_n").alias("n_items"), F.sum("_value").cast(MONEY_SUM).cast("double").alias("gmv"))
    for column, name in (("order_id", "n_orders"), ("customer_unique_id", "n_persons")):
        totals = left_join(totals, distinct_per_subtotal(rows, dimensions, column, name), keys, null_safe=True)
    return totals.select(*keys, "n_items", F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
                         F.coalesce("n_persons", F.lit(0)).alias("n_persons"), "gmv")


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the order-item fact for every combination of month, customer state, seller state and category.

    Orders and persons that span several groups count once in each subtotal.  Written to
    the job's folder.
    """
    star = StarSchema(spark, root)
    rows = star.fact_order_items("order_id", "customer_id", "seller_id", "product_id", "order_purchase_timestamp", "price", "freight_value")
    sellers = star.dim_sellers().select("seller_id", "seller_state")
    for dimension, column in ((star.customer_records("customer_unique_id", "customer_state"), "customer_id"),
                              (sellers, "seller_id"), (star.product_categories(), "product_id")):
        rows = left_join(rows, dimension, column, null_safe=True)
    rows = materialize(rows.select(month_text("order_purchase_timestamp").alias("purchase_month"), *DIMENSIONS[1:],
                                   "order_id", "customer_unique_id", "price", "freight_value"))
    return write_table(cube(rows), job_dir(spark, "sales_cube", root))
