"""Lineage of fact rows, and the log of values that deduplication drops."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tessera.plans.lineage import dimension_change_log, dropped_values, fact_row_lineage
from tessera.plans.quality import conflicting_id_versions
from tessera.plans.star import fact_order_items
from tessera.sources.position import POSITION
from tessera.sources.tables import read_raw
from tests.conftest import rows_of_spark


def test_fact_values_follow_from_the_listed_rows(spark, data_dir):
    raw = {t: {r[POSITION]: r for r in df.collect()} for t, df in read_raw(spark, data_dir, position=True).items() if t != "geolocation"}
    behind = defaultdict(lambda: defaultdict(list))
    for r in fact_row_lineage(spark, data_dir).collect():
        behind[r.item_position, r.order_position][r.table_name].append(raw[r.table_name][r.source_position])
    rebuilt = []
    for (item_at, order_at), rows in behind.items():
        item, = rows["order_items"]
        order = rows["market_orders"][0] if order_at is not None else None
        assert item[POSITION] == item_at and (order is None or order.order_id == item.order_id)
        keys = [rows[t][0][POSITION] + 1 if rows[t] else None for t in ("order_customers", "sellers", "products")]
        paid, scores = rows["order_payments"], [r.review_score for r in rows["order_reviews"] if r.review_score is not None]
        rebuilt.append((item.order_id, item.order_item_id, order and order.order_status, *keys,
                        round(sum(p.payment_value or 0.0 for p in paid) + 0.0, 2) if paid else None,
                        max((p.payment_installments for p in paid), default=None), sum(scores) / len(scores) if scores else None))
    fact = fact_order_items(spark, data_dir).select(
        "order_id", "order_item_id", "order_status", "customer_key", "seller_key", "product_key",
        F.round("total_payment_value", 2), "payment_installments", "average_review_score")
    assert sorted(map(str, rebuilt)) == sorted(map(str, rows_of_spark(fact)))


def test_change_log_lists_the_conflicting_ids(spark, data_dir):
    log = dimension_change_log(spark, data_dir).collect()
    tables = {"order_customers": "dim_customers", "sellers": "dim_sellers", "products": "dim_products"}
    want = {(tables[r.table_name], r.id_value) for r in conflicting_id_versions(spark, data_dir).collect() if r.table_name in tables}
    assert {(r.dimension_name, r.id) for r in log} == want


def test_dropped_values_compare_null_with_values(spark):
    # Made-up rows: "a" loses its city and changes its number twice; "b" only repeats.
    rows = [("a", "x", 1), ("b", None, 2), ("a", None, 1), ("b", None, 2), ("a", "x", 3), ("a", None, 1), ("a", "X", 3), (None, "p", 1), (None, "q", 1)]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], f"id string, city string, n int, {POSITION} long")
    assert {tuple(r) for r in dropped_values(df, "id").collect()} == {
        ("a", "city", "x", None, 2, 2), ("a", "city", "x", "X", 1, 6), ("a", "n", "1", "3", 2, 4), (None, "city", "p", "q", 1, 8)}
