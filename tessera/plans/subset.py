"""A small copy of the raw tables to develop against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.profiling import union_all
from tessera.session import job_dir, materialize
from tessera.sources.position import POSITION
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_raw, table_path

# The share of persons whose orders are copied.
SHARE = 0.05
DRAWS = 1_000_000


def drawn(person: str, share: float = SHARE):
    """Whether a person is in the copy.  It depends on the id alone, so every run draws the same persons."""
    return F.pmod(F.xxhash64(person), F.lit(DRAWS)) < round(share * DRAWS)


def subset_tables(raw: dict[str, DataFrame], share: float = SHARE) -> dict[str, DataFrame]:
    """The rows of the raw tables that belong to a ``share`` of all persons.

    A person brings their buyer records, orders, items, payments and reviews, and these
    the products, sellers, coordinates and translations that they refer to.  A reference
    that finds a row in ``raw`` therefore finds one in the copy.
    """
    kept: dict[str, DataFrame] = {}

    def keep(table: str, column: str, *referring: tuple[str, str]) -> None:
        # Distinct values first: a seller or zip prefix may stand in a large share of the rows.
        values = union_all([kept[other].select(F.col(c).alias("_value")) for other, c in referring]).distinct()
        kept[table] = materialize(raw[table].join(values, F.col(column) == F.col("_value"), "left_semi"))

    customers = raw["order_customers"]
    kept["order_customers"] = materialize(customers.where(F.col("customer_unique_id").isNotNull() & drawn("customer_unique_id", share)))
    keep("market_orders", "customer_id", ("order_customers", "customer_id"))
    for table in ("order_items", "order_payments", "order_reviews"):
        keep(table, "order_id", ("market_orders", "order_id"))
    keep("products", "product_id", ("order_items", "product_id"))
    keep("sellers", "seller_id", ("order_items", "seller_id"))
    keep("geolocation", "geolocation_zip_code_prefix", ("order_customers", "customer_zip_code_prefix"),
         ("sellers", "seller_zip_code_prefix"))
    keep("category_translation", "product_category_name", ("products", "product_category_name"))
    return kept


def referential_subset(spark: SparkSession, root: str) -> DataFrame:
    """Cut a small copy of the nine raw tables in which joins still find their rows.

    The copy has the layout of ``root``, with rows in file order, so that every job runs
    on it unchanged.  It lies in the job's folder.  Returned are the table and file
    position of each copied row.
    """
    folder = job_dir(spark, "referential_subset", root)
    kept = subset_tables(read_raw(spark, root, position=True))
    for name, rows in kept.items():
        # Part files are numbered by range, so reading them in path order gives the order of the source.
        ordered = rows.repartitionByRange(POSITION).sortWithinPartitions(POSITION)
        write_table(ordered.drop(POSITION), table_path(folder, name))
    return union_all([rows.select(F.lit(name).alias("table_name"), F.col(POSITION).alias("source_position"))
                      for name, rows in kept.items()])
