"""Keeping a written star schema up to date as raw rows arrive.

A schema's folder holds the raw rows seen so far, the dimensions, and the fact
partitioned by purchase month.  A refresh finds the orders that new rows of any
table can touch, computes only their fact rows and replaces only the months these
lie in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import month_text
from tessera.operators.profiling import union_all
from tessera.plans.warehouse import FACT_COLUMNS, StarSchema, fact_order_items, surrogate_key_map
from tessera.schemas import RAW_TABLES, raw_schema
from tessera.sources.position import POSITION
from tessera.sources.sinks import write_table

# Each dimension with the raw tables it is built from.
DIMENSIONS = {"dim_customers": ("order_customers", "geolocation"), "dim_sellers": ("sellers", "geolocation"),
              "dim_products": ("products", "category_translation")}
# Where an order refers to a dimension's rows: raw table, id, and the table that holds the reference.
REFERENCES = (("order_customers", "customer_id", "market_orders"), ("sellers", "seller_id", "order_items"),
              ("products", "product_id", "order_items"))
MONTH = "purchase_month"


def _in(df: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``column`` is (or with ``left_anti``, is not) in the only column of ``keys``; null equals null."""
    return df.join(keys.toDF("_key"), F.col(column).eqNullSafe(F.col("_key")), how)


def _at_once(jobs: Sequence[Callable[[], object]]) -> list:
    """The results of ``jobs``, which share the cluster: one's last tasks leave room for the next one's first."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def _write_dimensions(star: StarSchema, folder: str, changed: set[str]) -> None:
    _at_once([partial(write_table, getattr(star, name)(), f"{folder}/{name}")
              for name, sources in DIMENSIONS.items() if changed.intersection(sources)])


def create_star_schema(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Write the star schema of the raw ``tables`` (each with ``_src_pos``) to ``folder``."""
    raw = dict(zip(tables, _at_once([partial(write_table, df, f"{folder}/raw/{t}") for t, df in tables.items()])))
    star = StarSchema(spark, folder, tables=raw)
    fact = star.fact_order_items().withColumn(MONTH, month_text("order_purchase_timestamp"))
    # Months that only an earlier schema in this folder had go too.
    months = fact.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH)
    _at_once([partial(_write_dimensions, star, folder, set(RAW_TABLES)), partial(months.parquet, f"{folder}/fact_order_items")])


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of the schema in ``folder``, with its partition column ``purchase_month``."""
    path = f"{folder}/fact_order_items"
    schema = spark.read.parquet(path).schema
    return spark.read.schema(", ".join(f"{f.name} {'string' if f.name == MONTH else f.dataType.simpleString()}"
                                       for f in schema)).parquet(path)


def touched_orders(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Ids of all orders whose fact rows the ``new`` raw rows may add or change (``order_id``, distinct).

    Besides orders with new rows of their own, these are the orders that refer to a
    customer, seller or product unknown so far: they gain its surrogate key.
    """
    found = [new[t].select("order_id") for t in ("order_items", "market_orders", "order_payments", "order_reviews")]
    for table, column, holder in REFERENCES:
        unknown = _in(new[table].select(column).distinct(), column, old[table].select(column), "left_anti")
        found.append(_in(old[holder], column, unknown).select("order_id"))
    return reduce(DataFrame.unionByName, found).distinct()


def _fact_of(raw: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
    """The fact rows of the ``touched`` orders, from all ``raw`` rows."""
    part = {t: _in(raw[t], "order_id", touched) for t in ("order_items", "market_orders", "order_payments", "order_reviews")}
    star = StarSchema(touched.sparkSession, "", tables={**raw, **part})
    buyers = _in(raw["order_customers"], "customer_id", part["market_orders"].select("customer_id").distinct())
    # An item without an order has no customer, which is matched like any other id.
    buyers = buyers.unionByName(raw["order_customers"].where("customer_id IS NULL"))
    return fact_order_items(
        part["order_items"], part["market_orders"], surrogate_key_map(buyers, "customer_id", "customer_key"),
        star.key_map("sellers", "seller_id", "seller_key"), star.key_map("products", "product_id", "product_key"),
        star.payments_agg(), star.latest_review_scores())


def changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose rows differ as multisets: ``order_id``, ``n_rows_before``, ``n_rows_after``."""
    sides = before.select(*FACT_COLUMNS, F.lit(-1).alias("_side")).unionByName(after.select(*FACT_COLUMNS, F.lit(1).alias("_side")))
    differ = sides.groupBy(*FACT_COLUMNS).agg(F.sum("_side").alias("_more")).where("_more != 0").select("order_id").distinct()
    return _in(sides, "order_id", differ).groupBy("order_id").agg(
        F.count_if(F.col("_side") < 0).alias("n_rows_before"), F.count_if(F.col("_side") > 0).alias("n_rows_after"))


def _month_in(months: list[str | None]) -> Column:
    return F.coalesce(MONTH, F.lit("")).isin([m or "" for m in months])


def refresh_star_schema(spark: SparkSession, folder: str, arrived: dict[str, DataFrame]) -> DataFrame:
    """Bring the schema in ``folder`` up to date with ``arrived`` raw rows and return ``changed_orders``.

    Each table of ``arrived`` carries ``_src_pos``.  Rows up to the last position seen
    are passed over, so a load that is applied again changes nothing.  New raw rows
    are stored last: a refresh that stopped half-way is finished by repeating it, and
    then reports the orders that it still had to change.
    """
    old = {t: spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in raw_schema(t))}, {POSITION} bigint")
           .parquet(f"{folder}/raw/{t}") for t in RAW_TABLES}
    last = dict(union_all([df.agg(F.coalesce(F.max(POSITION), F.lit(-1)).alias("last")).select(F.lit(t).alias("name"), "last")
                           for t, df in old.items()]).collect())
    new = {t: arrived[t].where(F.col(POSITION) > last[t]) for t in RAW_TABLES}
    counts = union_all([df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("name"), "n") for t, df in new.items()])
    changed = {r.name for r in counts.where("n > 0").collect()}
    if not changed:
        return spark.createDataFrame([], "order_id string, n_rows_before bigint, n_rows_after bigint")
    raw = {t: old[t].unionByName(new[t].select(old[t].columns)) for t in RAW_TABLES}

    touched = write_table(touched_orders(old, new), f"{folder}/refresh/touched")
    fact = read_fact(spark, folder)
    before = _in(fact, "order_id", touched)
    after = write_table(_fact_of(raw, touched).withColumn(MONTH, month_text("order_purchase_timestamp")), f"{folder}/refresh/fact")
    changes = write_table(changed_orders(before, after), f"{folder}/refresh/changes")

    def replace_months() -> None:
        old_months, new_months = ({r[0] for r in df.select(MONTH).distinct().collect()} for df in (before, after))
        if not old_months | new_months:
            return
        rest = _in(fact.where(_month_in([*(old_months | new_months)])), "order_id", touched, "left_anti")
        # Of these months, all rows may have moved.
        gone = old_months - new_months
        if gone:
            gone -= {r[0] for r in rest.where(_month_in([*gone])).select(MONTH).distinct().collect()}
        # The months are replaced once all new files are written, so they can be read until then.
        (rest.unionByName(after.select(rest.columns)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH).parquet(f"{folder}/fact_order_items"))
        for month in gone:
            name = month or "__HIVE_DEFAULT_PARTITION__"
            rest.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{folder}/fact_order_items/{MONTH}={name}")

    _at_once([replace_months, partial(_write_dimensions, StarSchema(spark, folder, tables=raw), folder, changed)])
    _at_once([partial(new[t].select(old[t].columns).write.mode("append").parquet, f"{folder}/raw/{t}") for t in changed])
    return changes
