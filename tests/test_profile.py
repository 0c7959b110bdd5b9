"""Profiling jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tessera.plans import profile, profile_sql
from tessera.plans.warehouse import StarSchema
from tests.conftest import assert_same_rows

CASES = [(f"profile_{t}", getattr(profile, f"profile_{t}"), profile_sql.PROFILE_SUMMARY_SQL[t])
         for t in profile.PROFILED_TABLES] + [
    ("profile_raw_tables", profile.profile_raw_tables, profile_sql.PROFILE_RAW_TABLES_SQL),
    ("key_uniqueness_checks", profile.key_uniqueness_checks, profile_sql.KEY_UNIQUENESS_CHECKS_SQL),
    ("composite_key_duplicates", profile.composite_key_duplicates,
     profile_sql.COMPOSITE_KEY_DUPLICATES_SQL),
    ("value_frequencies", profile.value_frequencies, profile_sql.VALUE_FREQUENCIES_SQL),
    ("date_ranges", profile.date_ranges, profile_sql.DATE_RANGES_SQL),
    ("histograms", profile.histograms, profile_sql.HISTOGRAMS_SQL),
    ("describe_categorical_orders", profile.describe_categorical_orders,
     profile_sql.DESCRIBE_CATEGORICAL_ORDERS_SQL),
    ("exact_duplicate_rows", profile.exact_duplicate_rows, profile_sql.EXACT_DUPLICATE_ROWS_SQL),
    ("row_count_reconciliation", profile.row_count_reconciliation,
     profile_sql.ROW_COUNT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01, rel=1e-7)


def test_review_scores_are_listed_by_score(spark, sf001):
    results = profile.profile_table("order_reviews", StarSchema(spark, sf001).raw("order_reviews", position=True))
    counts = results["value_counts"].where("column_name = 'review_score'").orderBy("rank").collect()
    assert [r.value for r in counts] == ["1", "2", "3", "4", "5"]
