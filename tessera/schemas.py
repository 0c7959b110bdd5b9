"""Declared schemas of the nine raw marketplace tables.

Column names and order are those of the raw export, including its two
misspelt ``lenght`` columns.  Review dates arrive as text and are parsed when
the tables are loaded (see ``sources.raw``).
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

RAW_DDL: dict[str, str] = {
    "market_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, "
        "order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"),
    "order_items": (
        "order_id STRING, order_item_id BIGINT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP_NTZ, price DOUBLE, freight_value DOUBLE"),
    "order_payments": (
        "order_id STRING, payment_sequential BIGINT, payment_type STRING, "
        "payment_installments BIGINT, payment_value DOUBLE"),
    "order_reviews": (
        "review_id STRING, order_id STRING, review_score BIGINT, "
        "review_comment_title STRING, review_comment_message STRING, "
        "review_creation_date STRING, review_answer_timestamp STRING"),
    "order_customers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix INT, "
        "customer_city STRING, customer_state STRING"),
    "products": (
        "product_id STRING, product_category_name STRING, product_name_lenght BIGINT, "
        "product_description_lenght BIGINT, product_photos_qty BIGINT, "
        "product_weight_g BIGINT, product_length_cm BIGINT, product_height_cm BIGINT, "
        "product_width_cm BIGINT"),
    "sellers": (
        "seller_id STRING, seller_zip_code_prefix INT, seller_city STRING, "
        "seller_state STRING"),
    "geolocation": (
        "geolocation_zip_code_prefix INT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
        "geolocation_city STRING, geolocation_state STRING"),
    "category_translation": (
        "product_category_name STRING, product_category_name_english STRING"),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_DDL)

# Text columns that hold timestamps in the raw export, with their format.
TIMESTAMP_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_TEXT_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


_TYPES = {"STRING": StringType, "BIGINT": LongType, "INT": IntegerType, "DOUBLE": DoubleType,
          "TIMESTAMP_NTZ": TimestampNTZType, "BOOLEAN": BooleanType}


def columns_of(ddl: str) -> list[tuple[str, str]]:
    """``name TYPE, ...`` as (name, TYPE) pairs."""
    return [tuple(part.strip().split()) for part in ddl.split(",")]


def schema_of(ddl: str) -> StructType:
    """A StructType from ``name TYPE, ...`` (flat columns of the types above)."""
    return StructType([StructField(n, _TYPES[t.upper()](), True) for n, t in columns_of(ddl)])


def raw_schema(table: str) -> StructType:
    return schema_of(RAW_DDL[table])


def column_names(table: str) -> list[str]:
    return [n for n, _ in columns_of(RAW_DDL[table])]
