"""DuckDB SQL stating what the analytics reports return.  Used to test the Spark jobs."""

from tessera.plans.star_sql import (CUSTOMER_RECORDS_CTE, DIM_PRODUCTS_CTE, LATEST_REVIEW_SCORES_CTE,
                                    ORDER_SNAPSHOT_CTE, PAYMENTS_AGG_CTE, STAR_CTES, with_ctes)

PERSON_ORDERS_CTE = """person_orders AS (
  SELECT o.*, c.customer_unique_id FROM orders_now o JOIN customer_records c USING (customer_id)
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL)"""

SECONDS = "(epoch_us({b}) - epoch_us({a})) / 1e6"

MONTHLY_GMV_SQL = with_ctes(STAR_CTES, body="""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) + coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv
FROM fact_order_items WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1""")

DELIVERY_PERFORMANCE_BY_STATE_SQL = with_ctes(ORDER_SNAPSHOT_CTE, CUSTOMER_RECORDS_CTE, body=f"""
SELECT c.customer_state, count(*) AS n_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS n_late,
       (count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)) / count(*) AS late_rate,
       avg({SECONDS.format(a='o.order_purchase_timestamp', b='o.order_delivered_customer_date')} / 86400) AS avg_delivery_days
FROM orders_now o LEFT JOIN customer_records c USING (customer_id)
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_purchase_timestamp IS NOT NULL
GROUP BY 1""")

REVIEW_SCORE_BY_DELIVERY_DELAY_SQL = with_ctes(ORDER_SNAPSHOT_CTE, LATEST_REVIEW_SCORES_CTE, body="""
SELECT CAST(greatest(-20, least(20, CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE))) AS INTEGER) AS delay_days,
       count(*) AS n_orders, avg(r.average_review_score) AS avg_score
FROM orders_now o JOIN latest_review_scores r USING (order_id)
WHERE o.order_delivered_customer_date IS NOT NULL AND r.average_review_score IS NOT NULL
GROUP BY 1""")

TOP_SELLERS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank, seller_id, revenue, n_items, n_orders
FROM (SELECT seller_id, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue, count(*) AS n_items,
             count(DISTINCT order_id) AS n_orders
      FROM order_items WHERE seller_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10"""

CATEGORY_SALES_SQL = with_ctes(STAR_CTES, body="""
SELECT p.product_category_name, count(*) AS n_items, CAST(sum(CAST(f.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       avg(f.price) AS avg_price
FROM fact_order_items f LEFT JOIN dim_products p USING (product_key) GROUP BY 1""")

SELLER_MONTHLY_CTE = """seller_monthly AS (
  SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS n_items,
         CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM order_items i JOIN orders_now o USING (order_id) WHERE i.seller_id IS NOT NULL GROUP BY 1, 2)"""

SELLER_MONTHLY_SALES_SQL = with_ctes(ORDER_SNAPSHOT_CTE, SELLER_MONTHLY_CTE, body="SELECT * FROM seller_monthly")

REPEAT_CUSTOMERS_SQL = with_ctes(CUSTOMER_RECORDS_CTE, body="""
SELECT n_orders, count(*) AS n_persons FROM (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n_orders
  FROM (SELECT DISTINCT order_id, customer_id FROM market_orders WHERE order_id IS NOT NULL) o
  JOIN customer_records c USING (customer_id) GROUP BY 1) GROUP BY 1""")

PAYMENT_MIX_BY_MONTH_SQL = with_ctes(ORDER_SNAPSHOT_CTE, body="""
SELECT purchase_month, payment_type, n_payments, CAST(total AS DOUBLE) AS total_value,
       CASE WHEN sum(total) OVER (PARTITION BY purchase_month) <> 0
            THEN CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY purchase_month) AS DOUBLE) END AS value_share
FROM (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, p.payment_type, count(*) AS n_payments,
             coalesce(sum(CAST(p.payment_value AS DECIMAL(18,2))), 0) AS total
      FROM order_payments p JOIN orders_now o USING (order_id) GROUP BY 1, 2)""")

ORDER_STATUS_FUNNEL_SQL = with_ctes(ORDER_SNAPSHOT_CTE, body="""
SELECT order_status, count(*) AS n_orders, count(order_approved_at) AS n_approved,
       count(order_delivered_carrier_date) AS n_handed_over, count(order_delivered_customer_date) AS n_delivered
FROM orders_now GROUP BY 1""")

CUSTOMER_SELLER_DISTANCE_SQL = with_ctes(STAR_CTES, body="""
SELECT seller_state, customer_state, count(*) AS n_items, count(d) AS n_with_distance, avg(d) AS avg_distance_km
FROM (SELECT s.seller_state, c.customer_state,
             CASE WHEN c.lat + c.lng + s.lat + s.lng IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2)
               + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(c.lng)) / 2), 2)))) END AS d
      FROM fact_order_items f LEFT JOIN dim_customers c USING (customer_key)
      LEFT JOIN dim_sellers s USING (seller_key))
GROUP BY 1, 2""")

ITEMS_WITH_CATEGORY_CTE = """items_cat AS (
  SELECT i.*, p.product_category_name FROM order_items i JOIN dim_products p USING (product_id))"""

CATEGORY_PAIRS_IN_ORDERS_SQL = with_ctes(DIM_PRODUCTS_CTE, ITEMS_WITH_CATEGORY_CTE, body="""
SELECT a.c AS category_a, b.c AS category_b, count(*) AS n_orders
FROM (SELECT DISTINCT order_id, product_category_name AS c FROM items_cat
      WHERE order_id IS NOT NULL AND product_category_name IS NOT NULL) a
JOIN (SELECT DISTINCT order_id, product_category_name AS c FROM items_cat
      WHERE order_id IS NOT NULL AND product_category_name IS NOT NULL) b
  ON a.order_id = b.order_id AND a.c < b.c
GROUP BY 1, 2""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_ctes(DIM_PRODUCTS_CTE, ITEMS_WITH_CATEGORY_CTE, body="""
SELECT product_category_name, CAST(rank AS INTEGER) AS rank, product_id, n_items, revenue FROM (
  SELECT product_category_name, product_id, count(*) AS n_items,
         CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
         row_number() OVER (PARTITION BY product_category_name
                            ORDER BY count(*) DESC, sum(CAST(price AS DECIMAL(18,2))) DESC NULLS LAST, product_id) AS rank
  FROM items_cat GROUP BY 1, 2)
WHERE rank <= 5""")

MONTHLY_SELLER_LEADERBOARD_SQL = with_ctes(ORDER_SNAPSHOT_CTE, SELLER_MONTHLY_CTE, body="""
, ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY purchase_month ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank,
                    CAST(strptime(purchase_month || '-01', '%Y-%m-%d') AS DATE) AS d FROM seller_monthly)
SELECT r.purchase_month, r.rank, r.seller_id, r.revenue, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.seller_id = r.seller_id AND p.d = r.d - INTERVAL 1 MONTH
WHERE r.rank <= 3""")

DAYS_BETWEEN_ORDERS_SQL = with_ctes(ORDER_SNAPSHOT_CTE, CUSTOMER_RECORDS_CTE, PERSON_ORDERS_CTE, body=f"""
SELECT customer_unique_id, order_id, previous_order_id, gap_days FROM (
  SELECT customer_unique_id, order_id,
         lag(order_id) OVER w AS previous_order_id,
         {SECONDS.format(a='lag(order_purchase_timestamp) OVER w', b='order_purchase_timestamp')} / 86400 AS gap_days
  FROM person_orders WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id))
WHERE previous_order_id IS NOT NULL""")

FREIGHT_SHARE_BY_CATEGORY_SQL = with_ctes(STAR_CTES, body="""
SELECT product_category_name, customer_state, count(*) AS n_items,
       CASE WHEN sum(CAST(price AS DECIMAL(18,2))) + sum(CAST(freight_value AS DECIMAL(18,2))) <> 0
            THEN CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE)
                 / CAST(sum(CAST(price AS DECIMAL(18,2))) + sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) END AS freight_share
FROM fact_order_items f LEFT JOIN dim_products p USING (product_key) LEFT JOIN dim_customers c USING (customer_key)
WHERE f.price IS NOT NULL AND f.freight_value IS NOT NULL GROUP BY 1, 2""")

INSTALLMENTS_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, payment_installments, count(*) AS n_payments, avg(payment_value) AS avg_value
FROM order_payments GROUP BY 1, 2"""

ORDER_SUMMARY_SQL = with_ctes(ORDER_SNAPSHOT_CTE, PAYMENTS_AGG_CTE, LATEST_REVIEW_SCORES_CTE, body=f"""
, items AS (SELECT order_id, count(*) AS n,
                   CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) + coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS items_total
            FROM order_items WHERE order_id IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, coalesce(i.n, 0) AS n_items, i.items_total,
       pa.total_payment_value, pa.payment_installments, r.average_review_score,
       {SECONDS.format(a='o.order_purchase_timestamp', b='o.order_delivered_customer_date')} / 86400 AS delivery_days,
       CASE WHEN o.order_delivered_customer_date IS NOT NULL
            THEN o.order_delivered_customer_date > o.order_estimated_delivery_date END AS is_late
FROM orders_now o LEFT JOIN items i USING (order_id) LEFT JOIN payments_agg pa USING (order_id)
LEFT JOIN latest_review_scores r USING (order_id)""")

SELLER_SHIPPING_SLA_SQL = with_ctes(ORDER_SNAPSHOT_CTE, body="""
SELECT seller_id, count(*) AS n_items,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS n_late,
       (count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date)) / count(*) AS late_rate
FROM order_items i JOIN orders_now o USING (order_id)
WHERE i.seller_id IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL GROUP BY 1""")

APPROVAL_LAG_PERCENTILES_SQL = with_ctes(ORDER_SNAPSHOT_CTE, body=f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS n_orders,
       quantile_cont(h, 0.5) AS p50_hours, quantile_cont(h, 0.9) AS p90_hours
FROM (SELECT *, {SECONDS.format(a='order_purchase_timestamp', b='order_approved_at')} / 3600 AS h FROM orders_now
      WHERE order_approved_at IS NOT NULL AND order_purchase_timestamp IS NOT NULL)
GROUP BY 1""")

COHORT_RETENTION_SQL = with_ctes(ORDER_SNAPSHOT_CTE, CUSTOMER_RECORDS_CTE, PERSON_ORDERS_CTE, body="""
, active AS (SELECT DISTINCT customer_unique_id, year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) AS m FROM person_orders),
first AS (SELECT customer_unique_id, min(m) AS c FROM active GROUP BY 1)
SELECT printf('%04d-%02d', CAST(floor((c - 1) / 12) AS INTEGER), CAST((c - 1) % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, count(*) AS n_persons
FROM active JOIN first USING (customer_unique_id) GROUP BY 1, 2""")

RFM_SCORES_SQL = with_ctes(ORDER_SNAPSHOT_CTE, CUSTOMER_RECORDS_CTE, PERSON_ORDERS_CTE, PAYMENTS_AGG_CTE, body=f"""
SELECT customer_unique_id,
       {SECONDS.format(a='max(order_purchase_timestamp)', b='(SELECT max(order_purchase_timestamp) FROM person_orders)')} / 86400 AS recency_days,
       count(DISTINCT order_id) AS frequency,
       CAST(coalesce(sum(CAST(total_payment_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS monetary
FROM person_orders LEFT JOIN payments_agg USING (order_id) GROUP BY 1""")

SELLER_DELIVERY_SCORECARD_SQL = with_ctes(ORDER_SNAPSHOT_CTE, LATEST_REVIEW_SCORES_CTE, body="""
SELECT seller_id, count(*) AS n_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL) AS n_delivered,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS n_late,
       avg(r.average_review_score) AS avg_review_score,
       CASE WHEN count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date))
                 / (count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL)) END AS late_rate
FROM (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL AND order_id IS NOT NULL) s
JOIN orders_now o USING (order_id) LEFT JOIN latest_review_scores r USING (order_id)
GROUP BY 1""")

CATEGORY_MONTHLY_TREND_SQL = with_ctes(STAR_CTES, body="""
, monthly AS (
  SELECT p.product_category_name, strftime(f.order_purchase_timestamp, '%Y-%m') AS purchase_month,
         count(*) AS n_items, CAST(sum(CAST(f.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
         CAST(strptime(strftime(f.order_purchase_timestamp, '%Y-%m') || '-01', '%Y-%m-%d') AS DATE) AS d
  FROM fact_order_items f LEFT JOIN dim_products p USING (product_key)
  WHERE f.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 5)
SELECT m.product_category_name, m.purchase_month, m.n_items, m.revenue, m.revenue - p.revenue AS revenue_change
FROM monthly m LEFT JOIN monthly p
  ON m.product_category_name IS NOT DISTINCT FROM p.product_category_name AND p.d = m.d - INTERVAL 1 MONTH""")

_PARSE_TS = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
             "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")

REVIEW_RESPONSE_HOURS_SQL = f"""
SELECT strftime(c, '%Y-%m') AS creation_month, count(*) AS n_reviews,
       quantile_cont((epoch_us(a) - epoch_us(c)) / 1e6 / 3600, 0.5) AS p50_hours,
       quantile_cont((epoch_us(a) - epoch_us(c)) / 1e6 / 3600, 0.9) AS p90_hours
FROM (SELECT {_PARSE_TS.format(c='review_creation_date')} AS c, {_PARSE_TS.format(c='review_answer_timestamp')} AS a
      FROM order_reviews)
WHERE c IS NOT NULL AND a IS NOT NULL GROUP BY 1"""

FREIGHT_BY_DISTANCE_BAND_SQL = with_ctes(STAR_CTES, body="""
, d AS (SELECT f.price, f.freight_value,
               CASE WHEN c.lat + c.lng + s.lat + s.lng IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2)
                 + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(c.lng)) / 2), 2)))) END AS km
        FROM fact_order_items f JOIN dim_customers c USING (customer_key) JOIN dim_sellers s USING (seller_key)
        WHERE f.price IS NOT NULL AND f.freight_value IS NOT NULL)
SELECT CAST(floor(km / 250.0) * 250.0 AS DOUBLE) AS distance_band_km, count(*) AS n_items,
       avg(freight_value) AS avg_freight,
       CASE WHEN sum(CAST(price AS DECIMAL(18,2))) + sum(CAST(freight_value AS DECIMAL(18,2))) <> 0
            THEN CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE)
                 / CAST(sum(CAST(price AS DECIMAL(18,2))) + sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) END AS freight_share
FROM d WHERE km IS NOT NULL GROUP BY 1""")

REPEAT_PURCHASE_BY_FIRST_REVIEW_SQL = with_ctes(ORDER_SNAPSHOT_CTE, CUSTOMER_RECORDS_CTE, PERSON_ORDERS_CTE,
                                                LATEST_REVIEW_SCORES_CTE, body="""
, per_person AS (SELECT customer_unique_id, arg_min(order_id, (order_purchase_timestamp, order_id)) AS first_order,
                        count(DISTINCT order_id) AS n FROM person_orders GROUP BY 1)
SELECT CAST(round(r.average_review_score) AS INTEGER) AS first_score, count(*) AS n_persons,
       count(*) FILTER (WHERE p.n >= 2) AS n_returning,
       (count(*) FILTER (WHERE p.n >= 2)) / count(*) AS repeat_rate
FROM per_person p LEFT JOIN latest_review_scores r ON r.order_id = p.first_order GROUP BY 1""")

SELLER_COHORT_ACTIVITY_SQL = with_ctes(ORDER_SNAPSHOT_CTE, body="""
, active AS (SELECT DISTINCT i.seller_id, year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) AS m
             FROM order_items i JOIN orders_now o USING (order_id)
             WHERE i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
first AS (SELECT seller_id, min(m) AS c FROM active GROUP BY 1)
SELECT printf('%04d-%02d', CAST(floor((c - 1) / 12) AS INTEGER), CAST((c - 1) % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, count(*) AS n_sellers
FROM active JOIN first USING (seller_id) GROUP BY 1, 2""")
