"""Analytics reports against their SQL statements; approximate reports against
exact answers within their stated error."""

from __future__ import annotations

import pytest

from tessera.plans import analytics, analytics_sql
from tests.conftest import assert_same_rows, duck

EXACT = ["monthly_gmv", "delivery_performance_by_state", "review_score_by_delivery_delay",
         "top_sellers_by_revenue", "category_sales", "seller_monthly_sales", "repeat_customers",
         "payment_mix_by_month", "order_status_funnel", "customer_seller_distance",
         "category_pairs_in_orders", "top_products_per_category", "monthly_seller_leaderboard",
         "days_between_orders", "freight_share_by_category", "installments_by_payment_type",
         "order_summary", "seller_shipping_sla", "approval_lag_percentiles", "cohort_retention",
         "rfm_scores", "seller_delivery_scorecard", "category_monthly_trend", "review_response_hours",
         "freight_by_distance_band", "repeat_purchase_by_first_review", "seller_cohort_activity"]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, sf01, name):
    job = getattr(analytics, name)
    sql = getattr(analytics_sql, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, sf01), sql, sf01, rel=1e-7)


def test_approx_distinct_persons_within_five_percent(spark, sf01):
    got = {r.purchase_month: r.n_persons_est
           for r in analytics.approx_distinct_persons_by_month(spark, sf01).collect()}
    sql = analytics_sql.with_ctes(
        analytics_sql.ORDER_SNAPSHOT_CTE, analytics_sql.CUSTOMER_RECORDS_CTE,
        analytics_sql.PERSON_ORDERS_CTE,
        body="SELECT strftime(order_purchase_timestamp, '%Y-%m'), count(DISTINCT customer_unique_id) "
             "FROM person_orders GROUP BY 1")
    exact = dict(duck(sf01).execute(sql).fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_heavy_hitters_cover_every_seller_over_one_percent(spark, sf01):
    got = {r.seller_id: r for r in analytics.approx_heavy_hitter_sellers(spark, sf01).collect()}
    con = duck(sf01)
    total = con.execute("SELECT count(*) FROM order_items").fetchone()[0]
    exact = dict(con.execute("SELECT seller_id, count(*) FROM order_items WHERE seller_id IS NOT NULL "
                             "GROUP BY 1").fetchall())
    for s, n in exact.items():
        if n >= 0.01 * total:
            assert s in got
        if n < 0.005 * total:
            assert s not in got
    for s, r in got.items():
        assert abs(r.n_items_est - exact[s]) <= 0.001 * total
        assert abs(r.share_est - r.n_items_est / total) < 1e-12


def test_price_quartiles_rank_error_within_one_percent(spark, sf01):
    got = analytics.approx_price_quantiles_by_category(spark, sf01).collect()
    con = duck(sf01)
    sql = analytics_sql.with_ctes(analytics_sql.DIM_PRODUCTS_CTE, analytics_sql.ITEMS_WITH_CATEGORY_CTE,
                                  body="SELECT product_category_name, list(price ORDER BY price) FROM items_cat "
                                       "WHERE price IS NOT NULL GROUP BY 1")
    prices = dict(con.execute(sql).fetchall())
    assert len(got) == len(prices)
    for r in got:
        vals = prices[r.product_category_name]
        assert r.n_items == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in vals
            lo = vals.index(v)
            hi = len(vals) - 1 - vals[::-1].index(v)
            target = q * len(vals)
            err = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert err <= 0.01 * len(vals) + 1
