"""DuckDB SQL stating what the data-quality checks return.  Used to test the Spark jobs."""

from tessera.plans.quality import ID_COLUMNS, RELATIONSHIPS
from tessera.plans.star_sql import GEOLOCATION_CLEANED_CTE, ORDER_SNAPSHOT_CTE, PAYMENTS_AGG_CTE, with_ctes

_PARSE = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
          "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")

CONFLICTING_ID_VERSIONS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, CAST({c} AS VARCHAR) AS id_value, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY {c} HAVING count(*) > 1""" for t, c in ID_COLUMNS.items())

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{ch}' AS child_table, '{c}' AS child_column, '{p}' AS parent_table, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS n_orphans
FROM {ch}""" for ch, c, p, pc in RELATIONSHIPS)

ORDER_PAYMENT_RECONCILIATION_SQL = with_ctes(PAYMENTS_AGG_CTE, body="""
, items AS (SELECT order_id, coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) + coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS t
            FROM order_items WHERE order_id IS NOT NULL GROUP BY 1)
SELECT coalesce(i.order_id, p.order_id) AS order_id, CAST(i.t AS DOUBLE) AS items_total,
       p.total_payment_value AS payments_total,
       CAST(CAST(p.total_payment_value AS DECIMAL(28,2)) - i.t AS DOUBLE) AS difference
FROM items i FULL JOIN payments_agg p USING (order_id)
WHERE i.t IS NULL OR p.total_payment_value IS NULL OR abs(CAST(p.total_payment_value AS DECIMAL(28,2)) - i.t) > 0.01""")

ORDER_TIMELINE_ANOMALIES_SQL = with_ctes(ORDER_SNAPSHOT_CTE, body="""
SELECT order_id, 'approved_before_purchase' AS rule FROM orders_now WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT order_id, 'carrier_before_approval' FROM orders_now WHERE order_delivered_carrier_date < order_approved_at
UNION ALL SELECT order_id, 'delivered_before_carrier' FROM orders_now WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL SELECT order_id, 'delivered_without_date' FROM orders_now WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, 'date_without_delivered' FROM orders_now
  WHERE order_delivered_customer_date IS NOT NULL AND order_status IS DISTINCT FROM 'delivered'""")

GEOLOCATION_OUTLIERS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng, count(*) AS n_rows
FROM geolocation
WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
  AND NOT (geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34)
GROUP BY 1, 2, 3"""

UNMATCHED_LOCATIONS_SQL = with_ctes(GEOLOCATION_CLEANED_CTE, body=" UNION ALL ".join(f"""
SELECT '{name}' AS dimension_name, count(*) AS n_rows, count(*) FILTER (WHERE g.zip_code_prefix IS NULL) AS n_unmatched,
       count(*) FILTER (WHERE g.zip_code_prefix IS NULL AND (k.{p}_zip_code_prefix IS NULL
                         OR k.{p}_zip_code_prefix NOT IN (SELECT zip_code_prefix FROM geo_clean))) AS n_zip_absent
FROM (SELECT * FROM (SELECT *, row_number() OVER () - 1 AS pos FROM {table})
      QUALIFY row_number() OVER (PARTITION BY {p}_id ORDER BY pos) = 1) k
LEFT JOIN geo_clean g ON k.{p}_zip_code_prefix = g.zip_code_prefix AND k.{p}_city = g.city AND k.{p}_state = g.state"""
    for name, p, table in (("dim_customers", "customer", "order_customers"), ("dim_sellers", "seller", "sellers"))))

UNMAPPED_CATEGORIES_SQL = """
SELECT product_category_name, count(*) AS n_products
FROM (SELECT * FROM (SELECT *, row_number() OVER () - 1 AS pos FROM products)
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos) = 1)
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY 1"""

REVIEW_DATE_ANOMALIES_SQL = f"""
SELECT rule, count(*) AS n_rows FROM (
  SELECT CASE WHEN (review_creation_date IS NOT NULL AND {_PARSE.format(c='review_creation_date')} IS NULL)
                OR (review_answer_timestamp IS NOT NULL AND {_PARSE.format(c='review_answer_timestamp')} IS NULL)
              THEN 'unparsable'
              WHEN {_PARSE.format(c='review_answer_timestamp')} < {_PARSE.format(c='review_creation_date')}
              THEN 'answer_before_creation' END AS rule
  FROM order_reviews)
WHERE rule IS NOT NULL GROUP BY 1"""
