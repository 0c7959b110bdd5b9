"""DuckDB SQL stating what the loading jobs return, where SQL can.  Used to test the Spark jobs."""

from tessera.plans.star_sql import CUSTOMER_RECORDS_CTE, ORDER_SNAPSHOT_CTE, with_ctes

SCD2_CUSTOMER_ADDRESSES_SQL = with_ctes(CUSTOMER_RECORDS_CTE, body="""
, first_seen AS (SELECT customer_id, min(order_purchase_timestamp) AS t FROM market_orders
                 WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
seq AS (SELECT c.*, f.t,
               lag(c.customer_id) OVER w AS prev_id,
               lag(c.customer_zip_code_prefix) OVER w AS pz, lag(c.customer_city) OVER w AS pc,
               lag(c.customer_state) OVER w AS ps
        FROM customer_records c JOIN first_seen f USING (customer_id)
        WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY f.t, c.customer_id)),
flagged AS (SELECT *, CASE WHEN prev_id IS NULL OR pz IS DISTINCT FROM customer_zip_code_prefix
                             OR pc IS DISTINCT FROM customer_city OR ps IS DISTINCT FROM customer_state
                           THEN 1 ELSE 0 END AS n FROM seq),
versioned AS (SELECT *, sum(n) OVER (PARTITION BY customer_unique_id ORDER BY t, customer_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM flagged)
SELECT customer_unique_id, CAST(version AS BIGINT) AS version, customer_zip_code_prefix, customer_city,
       customer_state, t AS valid_from,
       lead(t) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to,
       lead(t) OVER (PARTITION BY customer_unique_id ORDER BY version) IS NULL AS is_current
FROM versioned WHERE n = 1""")

UPSERT_ORDER_SNAPSHOT_SQL = with_ctes(ORDER_SNAPSHOT_CTE.replace("WHERE order_id IS NOT NULL", ""),
                                      body="SELECT * FROM orders_now")
