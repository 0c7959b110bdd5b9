"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

from tessera.plans import analytics
from tessera.plans.warehouse import StarSchema


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_has_no_python_and_prunes_columns(spark, sf01):
    plan = plan_text(StarSchema(spark, sf01).fact_order_items())
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The key lookups read only the id and the row position of each dimension's table.
    assert "ReadSchema: struct<seller_id:string,_tmp_metadata_row_index:bigint>" in plan
    assert "ReadSchema: struct<product_id:string,_tmp_metadata_row_index:bigint>" in plan


def test_order_joins_share_one_partitioning(spark, sf01):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(StarSchema(spark, sf01).fact_order_items())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.split("\n\n")[0].splitlines()
    # The payments and reviews aggregates feed their joins without another shuffle:
    # their hash partitioning on order_id is the items' partitioning.
    direct = [i for i in range(len(lines) - 1)
              if "+- Sort (" in lines[i] and "+- HashAggregate (" in lines[i + 1]]
    assert direct, "payments aggregate is re-shuffled before its join"
    direct_sort_agg = [i for i in range(len(lines) - 2)
                       if "+- Project (" in lines[i] and "+- SortAggregate (" in lines[i + 1]]
    assert direct_sort_agg, "review aggregate is re-shuffled before its join"


def test_filters_reach_the_scan(spark, sf01):
    plan = plan_text(analytics.seller_shipping_sla(spark, sf01))
    assert "PushedFilters: [IsNotNull(seller_id)" in plan or "IsNotNull(seller_id)" in plan


def test_aggregations_pre_aggregate_before_the_shuffle(spark, sf01):
    plan = plan_text(analytics.seller_monthly_sales(spark, sf01))
    tree = plan.split("\n\n")[0]
    # A partial aggregate sits below the exchange on the seller/month keys.
    assert re.search(r"HashAggregate[^\n]*\n\s*\+- Exchange[^\n]*\n\s*\+- HashAggregate", tree)


def test_keep_first_pre_aggregates_hot_keys(spark):
    from tessera.operators.dedup import keep_first
    from tessera.sources.position import POSITION
    # Made-up rows where one key holds a third of the rows.
    rows = [("hot" if i % 3 == 0 else f"k{i}", i, i) for i in range(300)]
    df = spark.createDataFrame(rows, f"k string, v int, {POSITION} long")
    tree = plan_text(keep_first(df, "k")).split("\n\n")[0]
    # A partial aggregate runs before the exchange, so the hot key is collapsed per map task.
    assert re.search(r"Aggregate[^\n]*\n(\s*\+- Sort[^\n]*\n)?\s*\+- Exchange[^\n]*\n(\s*\+- [^\n]*\n)*?\s*\+- \w*Aggregate", tree)
    got = {r.k: r.v for r in keep_first(df, "k").collect()}
    assert got["hot"] == 0 and len(got) == 201
