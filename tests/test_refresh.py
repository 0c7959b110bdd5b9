"""A refreshed star schema equals one built from all rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans.refresh import create_star_schema, read_fact, refresh_star_schema
from tessera.schemas import RAW_TABLES
from tessera.sources.position import POSITION
from tessera.sources.tables import read_raw
from tests.conftest import rows_of_spark


def written(spark, folder):
    """The fact, and the dimensions without their means, whose last digits depend on the order of rows."""
    tables = {d: spark.read.parquet(f"{folder}/{d}") for d in ("dim_customers", "dim_sellers", "dim_products")}
    tables["fact"] = read_fact(spark, folder).drop("purchase_month")
    return {name: Counter(rows_of_spark(df.select(*[F.round(c, 9).alias(c) if c in ("lat", "lng") else c for c in df.columns])))
            for name, df in tables.items()}


def by_order(fact: Counter) -> dict:
    found: dict = {}
    for row, n in fact.items():
        found.setdefault(row[0], Counter())[row] = n
    return found


@pytest.mark.parametrize("share", [0.99, 0.3])
def test_refresh_equals_a_full_build(spark, sf001, tmp_path, share):
    tables = read_raw(spark, sf001, position=True)
    cuts = {t: int(df.count() * share) for t, df in tables.items()}
    folder, whole = f"{tmp_path}/refreshed", f"{tmp_path}/whole"
    create_star_schema(spark, tables, whole)
    create_star_schema(spark, {t: tables[t].where(F.col(POSITION) < cuts[t]) for t in RAW_TABLES}, folder)
    before = by_order(written(spark, folder)["fact"])
    rest = {t: tables[t].where(F.col(POSITION) >= cuts[t]) for t in RAW_TABLES}
    changes = {r.order_id: (r.n_rows_before, r.n_rows_after) for r in refresh_star_schema(spark, folder, rest).collect()}
    want = written(spark, whole)
    assert written(spark, folder) == want
    after = by_order(want["fact"])
    assert changes == {o: (before.get(o, Counter()).total(), rows.total()) for o, rows in after.items() if before.get(o) != rows}
    assert refresh_star_schema(spark, folder, rest).count() == 0
    assert written(spark, folder) == want


def test_a_late_customer_record_changes_its_orders_alone(spark, sf001, tmp_path):
    tables = read_raw(spark, sf001, position=True)
    late = tables["market_orders"].join(tables["order_items"], "order_id").where("customer_id IS NOT NULL").first()
    with_id = F.col("customer_id") == late.customer_id
    folder = f"{tmp_path}/late"
    create_star_schema(spark, {**tables, "order_customers": tables["order_customers"].where(~with_id)}, folder)
    # The record arrives after all others.
    top = tables["order_customers"].agg(F.max(POSITION)).first()[0]
    records = tables["order_customers"].where(with_id).limit(1).withColumn(POSITION, F.lit(top + 1))
    arrived = {t: df.limit(0) for t, df in tables.items()} | {"order_customers": records}
    changes = refresh_star_schema(spark, folder, arrived).collect()
    orders = {r.order_id for r in tables["market_orders"].where(with_id).collect()}
    assert changes and {r.order_id for r in changes} <= orders
    keys = read_fact(spark, folder).where(with_id).select("customer_key").distinct().collect()
    assert [r[0] for r in keys] == [top + 2]


def test_a_month_goes_when_all_its_rows_move(spark, sf001, tmp_path):
    tables = read_raw(spark, sf001, position=True)
    # Without their orders, all items lie in the month null.
    orders = tables["market_orders"]
    tables["order_items"] = tables["order_items"].join(orders.select("order_id").distinct(), "order_id", "left_semi")
    folder, whole = f"{tmp_path}/late", f"{tmp_path}/whole"
    create_star_schema(spark, {**tables, "market_orders": orders.limit(0)}, folder)
    assert [r[0] for r in read_fact(spark, folder).select("purchase_month").distinct().collect()] == [None]
    create_star_schema(spark, tables, whole)
    refresh_star_schema(spark, folder, {t: df.limit(0) for t, df in tables.items()} | {"market_orders": orders})
    assert written(spark, folder) == written(spark, whole)
    # The months are written once, without a copy of all their rows beside them.
    assert sorted(p.name for p in (tmp_path / "late/refresh").iterdir()) == ["changes", "fact", "touched"]
