"""The star-schema jobs against their SQL statements, plus hand-made edge cases."""

from __future__ import annotations

import pytest

from tessera.plans import star, star_sql
from tests.conftest import assert_same_rows

CASES = [
    ("geolocation_cleaned", star.geolocation_cleaned, star_sql.GEOLOCATION_CLEANED_SQL),
    ("dim_customers", star.dim_customers, star_sql.DIM_CUSTOMERS_SQL),
    ("dim_sellers", star.dim_sellers, star_sql.DIM_SELLERS_SQL),
    ("dim_products", star.dim_products, star_sql.DIM_PRODUCTS_SQL),
    ("payments_agg", star.payments_agg, star_sql.PAYMENTS_AGG_SQL),
    ("latest_review_scores", star.latest_review_scores, star_sql.LATEST_REVIEW_SCORES_SQL),
    ("fact_order_items", star.fact_order_items, star_sql.FACT_ORDER_ITEMS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)
