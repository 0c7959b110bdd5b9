"""DuckDB SQL stating what the star-schema jobs return, over views named after
the raw tables.  File position is ``row_number() OVER () - 1`` of a view, which
follows file order for a single-file scan.  Used to test the Spark jobs."""

POSITIONED = """{name}_pos AS (SELECT *, row_number() OVER () - 1 AS pos FROM {name})"""

GEOLOCATION_CLEANED_CTE = """geo_clean AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_city AS city,
         geolocation_state AS state, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM geolocation)
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
    AND geolocation_state IS NOT NULL
  GROUP BY 1, 2, 3)"""

DIM_CUSTOMERS_CTE = """order_customers_pos AS (SELECT *, row_number() OVER () - 1 AS pos FROM order_customers),
dim_customers AS (
  SELECT CAST(k.pos + 1 AS BIGINT) AS customer_key, k.customer_id, k.customer_unique_id,
         k.customer_zip_code_prefix, k.customer_city, k.customer_state, g.lat, g.lng
  FROM (SELECT * FROM order_customers_pos
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1) k
  LEFT JOIN geo_clean g ON k.customer_zip_code_prefix = g.zip_code_prefix
    AND k.customer_city = g.city AND k.customer_state = g.state)"""

DIM_SELLERS_CTE = """sellers_pos AS (SELECT *, row_number() OVER () - 1 AS pos FROM sellers),
dim_sellers AS (
  SELECT CAST(k.pos + 1 AS BIGINT) AS seller_key, k.seller_id, k.seller_zip_code_prefix,
         k.seller_city, k.seller_state, g.lat, g.lng
  FROM (SELECT * FROM sellers_pos
        QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY pos) = 1) k
  LEFT JOIN geo_clean g ON k.seller_zip_code_prefix = g.zip_code_prefix
    AND k.seller_city = g.city AND k.seller_state = g.state)"""

DIM_PRODUCTS_CTE = """products_pos AS (SELECT *, row_number() OVER () - 1 AS pos FROM products),
translation AS (
  SELECT product_category_name AS k, product_category_name_english AS v
  FROM (SELECT *, row_number() OVER () - 1 AS pos FROM category_translation)
  QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY pos DESC) = 1),
dim_products AS (
  SELECT CAST(p.pos + 1 AS BIGINT) AS product_key, p.product_id,
         CASE WHEN t.k IS NOT NULL THEN t.v ELSE p.product_category_name END AS product_category_name,
         p.product_name_lenght AS product_name_length,
         p.product_description_lenght AS product_description_length, p.product_photos_qty,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM (SELECT * FROM products_pos
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos) = 1) p
  LEFT JOIN translation t ON p.product_category_name = t.k)"""

PAYMENTS_AGG_CTE = """payments_agg AS (
  SELECT order_id,
         CAST(coalesce(sum(CAST(payment_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_payment_value,
         max(payment_installments) AS payment_installments
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id)"""

# Written as a filter on the per-order maximum so ties are all kept.
LATEST_REVIEW_SCORES_CTE = """reviews_ts AS (
  SELECT order_id, review_score,
         CASE WHEN regexp_full_match(review_answer_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered
  FROM order_reviews
  WHERE order_id IS NOT NULL),
latest_review_scores AS (
  SELECT order_id, CAST(avg(review_score) AS DOUBLE) AS average_review_score
  FROM (SELECT *, max(answered) OVER (PARTITION BY order_id) AS latest FROM reviews_ts
        WHERE answered IS NOT NULL)
  WHERE answered = latest
  GROUP BY order_id)"""

FACT_ORDER_ITEMS_CTE = """fact_order_items AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
         i.freight_value, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, c.customer_key, s.seller_key, p.product_key,
         pa.total_payment_value, pa.payment_installments, r.average_review_score
  FROM order_items i
  LEFT JOIN market_orders o ON i.order_id IS NOT DISTINCT FROM o.order_id
  LEFT JOIN dim_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
  LEFT JOIN dim_sellers s ON i.seller_id IS NOT DISTINCT FROM s.seller_id
  LEFT JOIN dim_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
  LEFT JOIN payments_agg pa ON i.order_id = pa.order_id
  LEFT JOIN latest_review_scores r ON i.order_id = r.order_id)"""

# Every model, for queries built on the fact.
STAR_CTES = ",\n".join([GEOLOCATION_CLEANED_CTE, DIM_CUSTOMERS_CTE, DIM_SELLERS_CTE,
                        DIM_PRODUCTS_CTE, PAYMENTS_AGG_CTE, LATEST_REVIEW_SCORES_CTE,
                        FACT_ORDER_ITEMS_CTE])

# Current state of each order: its last row in file order.
ORDER_SNAPSHOT_CTE = """orders_now AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM (SELECT *, row_number() OVER () - 1 AS pos FROM market_orders)
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) = 1)"""

# Buyer records, first row per customer id.
CUSTOMER_RECORDS_CTE = """customer_records AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM (SELECT *, row_number() OVER () - 1 AS pos FROM order_customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


GEOLOCATION_CLEANED_SQL = with_ctes(GEOLOCATION_CLEANED_CTE, body="SELECT * FROM geo_clean")
DIM_CUSTOMERS_SQL = with_ctes(GEOLOCATION_CLEANED_CTE, DIM_CUSTOMERS_CTE,
                              body="SELECT * FROM dim_customers")
DIM_SELLERS_SQL = with_ctes(GEOLOCATION_CLEANED_CTE, DIM_SELLERS_CTE, body="SELECT * FROM dim_sellers")
DIM_PRODUCTS_SQL = with_ctes(DIM_PRODUCTS_CTE, body="SELECT * FROM dim_products")
PAYMENTS_AGG_SQL = with_ctes(PAYMENTS_AGG_CTE, body="SELECT * FROM payments_agg")
LATEST_REVIEW_SCORES_SQL = with_ctes(LATEST_REVIEW_SCORES_CTE, body="SELECT * FROM latest_review_scores")
FACT_ORDER_ITEMS_SQL = with_ctes(STAR_CTES, body="SELECT * FROM fact_order_items")
