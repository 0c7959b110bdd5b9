"""DuckDB SQL stating what the single-step jobs return.  Used to test the Spark jobs."""

from tessera.plans.profile_sql import (categorical_sql, date_range_sql, duplicates_sql, frequencies_sql,
                                       histogram_sql, summary_sql, uniqueness_sql)
from tessera.plans.star_sql import DIM_PRODUCTS_CTE, GEOLOCATION_CLEANED_CTE, with_ctes

_PARSE = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
          "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")
_REVIEWS_TS = f"""reviews_ts AS (SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
  review_creation_date, {_PARSE.format(c='review_answer_timestamp')} AS review_answer_timestamp FROM order_reviews)"""
_FIRST_SELLERS = """(SELECT * FROM (SELECT *, row_number() OVER () - 1 AS _src_pos FROM sellers)
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY _src_pos) = 1)"""

STEPS_SQL = {
    "source_position": "SELECT *, CAST(row_number() OVER () - 1 AS BIGINT) AS _src_pos FROM order_customers",
    "project_columns": "SELECT customer_id, customer_unique_id FROM order_customers",
    "rename_columns": """SELECT product_id, product_category_name, product_name_lenght AS product_name_length,
        product_description_lenght AS product_description_length, product_photos_qty, product_weight_g,
        product_length_cm, product_height_cm, product_width_cm FROM products""",
    "filter_equal_columns": with_ctes(_REVIEWS_TS, body="""SELECT review_id, order_id, review_score, review_comment_title,
        review_comment_message, review_creation_date, review_answer_timestamp FROM (
        SELECT *, CASE WHEN order_id IS NOT NULL THEN max(review_answer_timestamp) OVER (PARTITION BY order_id) END AS l
        FROM reviews_ts) WHERE review_answer_timestamp = l"""),
    "drop_nulls": "SELECT product_description_lenght FROM products WHERE product_description_lenght IS NOT NULL",
    "distinct_rows": "SELECT DISTINCT * FROM geolocation",
    "dedupe_keep_first": """SELECT * FROM (SELECT *, CAST(row_number() OVER () - 1 AS BIGINT) AS _src_pos FROM order_customers)
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _src_pos) = 1""",
    "assign_surrogate_key": f"""SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
        CAST(_src_pos + 1 AS BIGINT) AS seller_key FROM {_FIRST_SELLERS}""",
    "left_join_enrich": """SELECT i.*, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
        o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date
        FROM order_items i LEFT JOIN market_orders o ON i.order_id IS NOT DISTINCT FROM o.order_id""",
    "left_join_composite": with_ctes(GEOLOCATION_CLEANED_CTE, body="""SELECT s.*, g.lat, g.lng FROM sellers s
        LEFT JOIN geo_clean g ON s.seller_zip_code_prefix = g.zip_code_prefix AND s.seller_city = g.city
        AND s.seller_state = g.state"""),
    "lookup_surrogate_key": with_ctes(DIM_PRODUCTS_CTE, body="""SELECT i.*, p.product_key FROM order_items i
        LEFT JOIN dim_products p ON i.product_id IS NOT DISTINCT FROM p.product_id"""),
    "translate_values": with_ctes(DIM_PRODUCTS_CTE, body="""SELECT p.product_id,
        CASE WHEN t.k IS NOT NULL THEN t.v ELSE p.product_category_name END AS product_category_name,
        p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
        p.product_length_cm, p.product_height_cm, p.product_width_cm
        FROM products p LEFT JOIN translation t ON p.product_category_name = t.k"""),
    "group_centroid": """SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state,
        avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng FROM geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL
        GROUP BY 1, 2, 3""",
    "group_sum_max": """SELECT order_id, CAST(coalesce(sum(CAST(payment_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_payment_value,
        max(payment_installments) AS payment_installments FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1""",
    "group_mean": "SELECT order_id, avg(review_score) AS mean_review_score FROM order_reviews WHERE order_id IS NOT NULL GROUP BY 1",
    "window_group_max": with_ctes(_REVIEWS_TS, body="""SELECT *, CASE WHEN order_id IS NOT NULL
        THEN max(review_answer_timestamp) OVER (PARTITION BY order_id) END AS latest_answer_timestamp FROM reviews_ts"""),
    "latest_per_key": with_ctes(_REVIEWS_TS, body="""SELECT * FROM reviews_ts
        WHERE order_id IS NOT NULL AND review_answer_timestamp IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC) = 1"""),
    "preview_rows": "SELECT *, CAST(row_number() OVER () - 1 AS BIGINT) AS _src_pos FROM market_orders LIMIT 5",
    "distribution_by_value": "SELECT review_score, count(*) AS n FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1",
    "stack_columns": """SELECT order_id, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS value
        FROM market_orders WHERE order_purchase_timestamp IS NOT NULL
        UNION ALL SELECT order_id, 'order_delivered_customer_date', order_delivered_customer_date
        FROM market_orders WHERE order_delivered_customer_date IS NOT NULL""",
    "parse_timestamps": f"""SELECT review_id, order_id, {_PARSE.format(c='review_creation_date')} AS review_creation_date,
        {_PARSE.format(c='review_answer_timestamp')} AS review_answer_timestamp FROM order_reviews""",
    "product_volume": """SELECT product_id, CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm AS product_volume
        FROM products WHERE product_length_cm IS NOT NULL AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL""",
    "table_shape": "SELECT 'order_items' AS table_name, count(*) AS n_rows, CAST(7 AS BIGINT) AS n_columns FROM order_items",
    "column_info": f"SELECT ordinal, column_name, data_type, n_non_null FROM ({summary_sql('order_items')})",
    "null_counts": f"SELECT column_name, n_null FROM ({summary_sql('products')})",
    "describe_numeric": f"""SELECT column_name, n_non_null AS n, mean, std, min, p25, p50, p75, max
        FROM ({summary_sql('order_payments')}) WHERE data_type IN ('int', 'bigint', 'double')""",
    "describe_categorical": categorical_sql("sellers"),
    "key_uniqueness": uniqueness_sql("order_reviews", ["review_id", "order_id"]),
    "duplicate_key_count": duplicates_sql("order_payments", ["order_id", "payment_sequential"]),
    "value_counts": frequencies_sql("market_orders", "order_status"),
    "date_range": date_range_sql("market_orders", ["order_purchase_timestamp", "order_delivered_customer_date"]),
    "histogram": f"SELECT column_name, bin, lower_edge, upper_edge, n FROM ({histogram_sql('order_payments', {'payment_value': 30})})",
}
