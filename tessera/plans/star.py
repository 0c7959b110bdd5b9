"""Star-schema jobs over a folder of raw tables.

Each job takes the session and the folder holding the raw tables, builds its
model with ``plans.warehouse`` and, where the model is a table of the schema,
writes it to the job's output folder (see ``session.job_dir``) and returns it
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.warehouse import StarSchema
from tessera.session import job_dir
from tessera.sources.sinks import write_table


def geolocation_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Mean coordinates per zip prefix, city and state over distinct geolocation rows."""
    return StarSchema(spark, root).geolocation_cleaned()


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension, written to ``<job dir>/dim_customers``."""
    df = StarSchema(spark, root).dim_customers()
    return write_table(df, job_dir(spark, "dim_customers", root))


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension, written to ``<job dir>/dim_sellers``."""
    df = StarSchema(spark, root).dim_sellers()
    return write_table(df, job_dir(spark, "dim_sellers", root))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension, written to ``<job dir>/dim_products``."""
    df = StarSchema(spark, root).dim_products()
    return write_table(df, job_dir(spark, "dim_products", root))


def payments_agg(spark: SparkSession, root: str) -> DataFrame:
    """Per order: total payment value and largest instalment count."""
    return StarSchema(spark, root).payments_agg()


def latest_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per order: mean score of the reviews tied at the latest answer time."""
    return StarSchema(spark, root).latest_review_scores()


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """The order-item fact, written to ``<job dir>/fact_order_items``."""
    df = StarSchema(spark, root).fact_order_items()
    return write_table(df, job_dir(spark, "fact_order_items", root))
