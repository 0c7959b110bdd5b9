"""Star-schema build: cleaned geolocation, three dimensions, two order-level
measures and the order-item fact.

Every builder is a function from DataFrames to a DataFrame so it can run on
any input (Parquet, CSV, a stream's micro-batch).  Inputs that need file
order carry the ``_src_pos`` column (see ``sources.position``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.scalar import parse_timestamp_text
from tessera.operators.aggregates import group_centroid, group_sum_max, mean_at_latest
from tessera.operators.dedup import assign_surrogate_key, distinct_rows, keep_first, keep_last
from tessera.operators.joins import left_join, translate_values
from tessera.sources.position import POSITION
from tessera.sources.tables import read_table

GEO_COLUMNS = ["zip_code_prefix", "city", "state", "lat", "lng"]
DIM_CUSTOMERS_COLUMNS = ["customer_key", "customer_id", "customer_unique_id",
                         "customer_zip_code_prefix", "customer_city", "customer_state", "lat", "lng"]
DIM_SELLERS_COLUMNS = ["seller_key", "seller_id", "seller_zip_code_prefix", "seller_city",
                       "seller_state", "lat", "lng"]
DIM_PRODUCTS_COLUMNS = ["product_key", "product_id", "product_category_name", "product_name_length",
                        "product_description_length", "product_photos_qty", "product_weight_g",
                        "product_length_cm", "product_height_cm", "product_width_cm"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date"]
ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                "price", "freight_value"]
FACT_COLUMNS = ITEM_COLUMNS + ORDER_COLUMNS[1:] + [
    "customer_key", "seller_key", "product_key", "total_payment_value", "payment_installments",
    "average_review_score"]


def geolocation_cleaned(geolocation: DataFrame) -> DataFrame:
    """Mean coordinates per (zip prefix, city, state) over distinct geolocation rows.

    Exact repeats are removed first, so a point seen many times counts once.
    Rows with a null zip, city or state are dropped; names compare exactly.
    """
    unique = distinct_rows(geolocation)
    keys = ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]
    means = group_centroid(unique, keys, "geolocation_lat", "geolocation_lng")
    return means.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state"),
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))


def _located_dimension(rows: DataFrame, id_col: str, key: str, prefix: str,
                       geo: DataFrame, columns: list[str]) -> DataFrame:
    kept = assign_surrogate_key(keep_first(rows, id_col), key)
    located = left_join(kept, geo.select("zip_code_prefix", "city", "state", "lat", "lng"),
                        [f"{prefix}_zip_code_prefix", f"{prefix}_city", f"{prefix}_state"],
                        right_on=["zip_code_prefix", "city", "state"])
    return located.select(*columns)


def dim_customers(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per order-level customer id (first in file), keyed by file position + 1,
    with the coordinates of its exact (zip, city, state)."""
    return _located_dimension(customers, "customer_id", "customer_key", "customer", geo,
                              DIM_CUSTOMERS_COLUMNS)


def dim_sellers(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per seller id (first in file), keyed by file position + 1, with coordinates."""
    return _located_dimension(sellers, "seller_id", "seller_key", "seller", geo,
                              DIM_SELLERS_COLUMNS)


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product id (first in file), keyed by file position + 1, with the
    misspelt length columns renamed and categories translated to English where a
    translation key equals the whole value (the later of two rows for a key wins)."""
    kept = assign_surrogate_key(keep_first(products, "product_id"), "product_key")
    renamed = kept.withColumnsRenamed({
        "product_name_lenght": "product_name_length",
        "product_description_lenght": "product_description_length"})
    translated = translate_values(renamed, "product_category_name", translation,
                                  "product_category_name", "product_category_name_english")
    return translated.select(*DIM_PRODUCTS_COLUMNS)


def payments_agg(payments: DataFrame) -> DataFrame:
    """Per order: exact total of payment values (0 if all null) and the largest instalment count."""
    return group_sum_max(payments, "order_id", "payment_value", "payment_installments",
                         "total_payment_value", "payment_installments")


def latest_review_scores(reviews: DataFrame) -> DataFrame:
    """Per order: mean score of the reviews tied at its latest answer time."""
    answered = F.col("review_answer_timestamp")
    if isinstance(reviews.schema["review_answer_timestamp"].dataType, StringType):
        answered = parse_timestamp_text(answered)
    parsed = reviews.select("order_id", "review_score", answered.alias("_answered"))
    return mean_at_latest(parsed, "order_id", "_answered", "review_score", "average_review_score")


def surrogate_key_map(rows: DataFrame, id_col: str, key: str) -> DataFrame:
    """``(id, key)`` pairs equal to those of the dimension built from ``rows``.

    A dimension's key is its first row's position + 1 and the dimension has one
    row per id, so looking keys up needs only ``min(position)`` per id: a
    fixed-width aggregate over two columns instead of whole rows.
    """
    return rows.groupBy(id_col).agg((F.min(POSITION) + F.lit(1)).cast("bigint").alias(key))


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``product_id`` and ``product_category_name`` of the product dimension, without its other columns."""
    kept = keep_first(products.select("product_id", "product_category_name", POSITION), "product_id")
    return translate_values(kept.drop(POSITION), "product_category_name", translation,
                            "product_category_name", "product_category_name_english")


def order_snapshot(orders: DataFrame, columns: Sequence[str] = ORDER_COLUMNS[1:]) -> DataFrame:
    """Current state of each order: its last row in file order; null ids are ignored.

    Only ``order_id`` and ``columns`` are read.
    """
    rows = orders.where(F.col("order_id").isNotNull()).select("order_id", *columns, POSITION)
    return keep_last(rows, "order_id").drop(POSITION)


def fact_order_items(items: DataFrame, orders: DataFrame, dim_cust: DataFrame,
                     dim_sell: DataFrame, dim_prod: DataFrame, payments: DataFrame,
                     reviews: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Every item row enriched by left joins: its order rows (each matching order row
    gives a fact row), the three surrogate keys, payment totals and review score.

    A null key matches a null key.  Items with an order id are joined to orders,
    payments and reviews by plain equality, which lets the three joins share
    one partitioning of the items with the hash partitioning of the two
    order-level aggregates (a null-safe key would re-shuffle both); the rare
    items without an order id take the null-matches-null joins in a branch of
    their own.  The dimension keys follow.  Reordering left joins whose right
    sides are unique per key does not change the result.  Joins that none of the
    wanted ``columns`` comes from are left out.
    """
    lookups = [(dim, id_col, key) for dim, id_col, key in (
        (dim_cust, "customer_id", "customer_key"), (dim_sell, "seller_id", "seller_key"),
        (dim_prod, "product_id", "product_key")) if key in columns]
    measures = [m for m in (payments, reviews) if set(columns) & set(m.columns) - {"order_id"}]
    used = {"order_id", *columns, *[id_col for _, id_col, _ in lookups]}
    item_rows = items.select(*[c for c in ITEM_COLUMNS if c in used])
    order_rows = orders.select(*[c for c in ORDER_COLUMNS if c in used])
    no_id = F.col("order_id").isNull()

    keyed = item_rows.where(~no_id)
    unkeyed = item_rows.where(no_id)
    for right in (order_rows, *measures):
        keyed = left_join(keyed, right, "order_id")
        unkeyed = left_join(unkeyed, right.where(no_id), "order_id", null_safe=True)
    fact = keyed.unionByName(unkeyed)
    for dim, id_col, key in lookups:
        fact = left_join(fact, dim.select(id_col, key), id_col, null_safe=True)
    return fact.select(*columns)


class StarSchema:
    """Lazily built models of one input folder, shared by the jobs that need them."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        """``tables`` supplies already loaded raw tables (each carrying ``_src_pos``)
        in place of reading them from ``root``."""
        self.spark, self.root, self.tables = spark, root, tables
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str, position: bool = False) -> DataFrame:
        key = f"raw:{name}:{position}"
        if key not in self._cache:
            if self.tables is not None:
                df = self.tables[name]
                self._cache[key] = df if position else df.drop(POSITION)
            else:
                self._cache[key] = read_table(self.spark, self.root, name, position=position)
        return self._cache[key]

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def geolocation_cleaned(self) -> DataFrame:
        return self._get("geo", lambda: geolocation_cleaned(self.raw("geolocation")))

    def dim_customers(self) -> DataFrame:
        return self._get("dc", lambda: dim_customers(self.raw("order_customers", True),
                                                     self.geolocation_cleaned()))

    def dim_sellers(self) -> DataFrame:
        return self._get("ds", lambda: dim_sellers(self.raw("sellers", True),
                                                   self.geolocation_cleaned()))

    def dim_products(self) -> DataFrame:
        return self._get("dp", lambda: dim_products(self.raw("products", True),
                                                    self.raw("category_translation", True)))

    def payments_agg(self) -> DataFrame:
        return self._get("pa", lambda: payments_agg(self.raw("order_payments")))

    def latest_review_scores(self) -> DataFrame:
        return self._get("lr", lambda: latest_review_scores(self.raw("order_reviews")))

    def product_categories(self) -> DataFrame:
        return self._get("pc", lambda: product_categories(self.raw("products", True),
                                                          self.raw("category_translation", True)))

    def orders(self, *columns: str) -> DataFrame:
        """Current order rows (last row per order id in file order): ``order_id`` and
        ``columns``, or all columns if none is named."""
        return self._get(f"os:{columns}", lambda: order_snapshot(
            self.raw("market_orders", True), columns or ORDER_COLUMNS[1:]))

    def customer_records(self, *columns: str) -> DataFrame:
        """Buyer records, first row per customer id in file order: ``customer_id`` and
        ``columns``, or all columns if none is named."""
        def build() -> DataFrame:
            rows = self.raw("order_customers", True)
            return keep_first(rows.select("customer_id", *columns, POSITION) if columns else rows, "customer_id").drop(POSITION)
        return self._get(f"cr:{columns}", build)

    def key_map(self, table: str, id_col: str, key: str) -> DataFrame:
        """The (id, surrogate key) pairs of a dimension, without building its other columns."""
        return self._get(f"keys:{table}", lambda: surrogate_key_map(
            self.raw(table, True).select(id_col, POSITION), id_col, key))

    def fact_order_items(self, *columns: str) -> DataFrame:
        """The order-item fact: ``columns``, or all columns if none is named."""
        return self._get(f"fact:{columns}", lambda: fact_order_items(
            self.raw("order_items"), self.raw("market_orders"),
            self.key_map("order_customers", "customer_id", "customer_key"),
            self.key_map("sellers", "seller_id", "seller_key"),
            self.key_map("products", "product_id", "product_key"),
            self.payments_agg(), self.latest_review_scores(), columns or FACT_COLUMNS))
