"""Operators on small hand-built inputs with odd rows, and against brute force."""

from __future__ import annotations

import math
import tempfile

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.scalar import haversine_km, parse_timestamp_text, product_volume
from tessera.operators.aggregates import exact_quantiles, mean_at_latest
from tessera.operators.dedup import assign_surrogate_key, keep_first, keep_last
from tessera.operators.joins import translate_values
from tessera.operators.ordering import global_index
from tessera.operators.profiling import (column_summary, date_range, describe_categorical,
                                         duplicate_key_count, histogram, key_uniqueness, value_counts)
from tessera.plans import warehouse
from tessera.schemas import TIMESTAMP_TEXT_REGEX
from tessera.sources.position import POSITION

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_keep_first_keys_leave_gaps(spark):
    df = spark.createDataFrame([("a", "x", 0), ("a", "y", 1), ("b", "z", 2)], f"id string, city string, {POSITION} long")
    got = assign_surrogate_key(keep_first(df, "id"), "key").select("key", "id", "city").collect()
    assert sorted(map(tuple, got)) == [(1, "a", "x"), (3, "b", "z")]


def test_keep_last_and_null_key_is_one_key(spark):
    df = spark.createDataFrame([(None, 1, 0), ("a", 2, 1), (None, 3, 2), ("a", 4, 3)], f"id string, v int, {POSITION} long")
    assert sorted(map(tuple, keep_last(df, "id").select("id", "v").collect()), key=str) == [("a", 4), (None, 3)]


def test_geolocation_mean_after_removing_repeats(spark):
    geo = spark.createDataFrame(
        [(1, 10.0, 1.0, "c", "S"), (1, 10.0, 1.0, "c", "S"), (1, 40.0, 4.0, "c", "S"), (1, 5.0, 5.0, None, "S")],
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string")
    assert [tuple(r) for r in warehouse.geolocation_cleaned(geo).collect()] == [(1, "c", "S", 25.0, 2.5)]


def test_location_join_is_exact(spark):
    geo = spark.createDataFrame([(1, "são paulo", "SP", 1.0, 2.0)], "zip_code_prefix int, city string, state string, lat double, lng double")
    sellers = spark.createDataFrame([("s1", 1, "sao paulo", "SP", 0)],
                                    f"seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string, {POSITION} long")
    row = warehouse.dim_sellers(sellers, geo).first()
    assert row.seller_key == 1 and row.lat is None and row.lng is None


def test_translate_last_key_wins_and_unmapped_pass(spark):
    lookup = spark.createDataFrame([("a", "x", 0), ("a", "y", 1)], f"k string, v string, {POSITION} long")
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "c string, i int")
    got = sorted(map(tuple, translate_values(df, "c", lookup, "k", "v").collect()), key=lambda r: r[1])
    assert got == [("y", 1), ("b", 2), (None, 3)]


def test_payments_agg_edge(spark):
    pays = spark.createDataFrame([("o1", 10.10, 1), ("o1", 20.20, 3), ("o2", None, 1), (None, 5.0, 1)],
                                 "order_id string, payment_value double, payment_installments long")
    got = sorted(map(tuple, warehouse.payments_agg(pays).collect()))
    assert got == [("o1", 30.3, 3), ("o2", 0.0, 1)]


def test_latest_review_scores_keep_ties(spark):
    rows = [("o1", "2018-01-01 00:00:00", 1), ("o1", "2018-01-02 00:00:00", 4), ("o1", "2018-01-02 00:00:00", 5),
            ("o2", None, 3), ("o3", "2018-01-01 00:00:00", 2), ("o3", "2018-01-02 00:00:00", None)]
    df = spark.createDataFrame(rows, "order_id string, review_answer_timestamp string, review_score long")
    got = {r.order_id: r.average_review_score for r in warehouse.latest_review_scores(df).collect()}
    assert got == {"o1": 4.5, "o3": None}


def test_fact_fan_out_unknowns_and_null_keys(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s1", None, 1.0, 0.5), ("o1", 2, "p1", "s1", None, 2.0, 0.5),
         ("o9", 1, "px", None, None, 3.0, 0.0), ("o3", 1, "p1", "s1", None, 4.0, 0.0)],
        "order_id string, order_item_id long, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double")
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered"), ("o2", "c2", "shipped"), ("o3", "c3", "shipped"), ("o3", "c3", "delivered")],
        "order_id string, customer_id string, order_status string")
    for c in warehouse.ORDER_COLUMNS[3:]:
        orders = orders.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    cust = spark.createDataFrame([("c1", 11)], "customer_id string, customer_key long")
    sell = spark.createDataFrame([("s1", 21), (None, 7)], "seller_id string, seller_key long")
    prod = spark.createDataFrame([("p1", 31)], "product_id string, product_key long")
    pays = spark.createDataFrame([("o1", 30.0, 2)], "order_id string, total_payment_value double, payment_installments long")
    revs = spark.createDataFrame([("o1", 4.0)], "order_id string, average_review_score double")
    fact = warehouse.fact_order_items(items, orders, cust, sell, prod, pays, revs)
    assert fact.columns == warehouse.FACT_COLUMNS
    rows = fact.collect()
    assert len(rows) == 5  # o1 two items, o9 one unknown item, o3 item twice (its order was sent twice)
    o1 = [r for r in rows if r.order_id == "o1"]
    assert {r.total_payment_value for r in o1} == {30.0} and {r.customer_key for r in o1} == {11}
    o9 = [r for r in rows if r.order_id == "o9"][0]
    assert o9.customer_id is None and o9.product_key is None and o9.seller_key == 7
    assert len([r for r in rows if r.order_id == "o3"]) == 2


def test_column_summary_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x long")
    r = column_summary(df).first()
    assert (r.n_non_null, r.n_null, r.mean, r.p25, r.p50, r.p75) == (4, 1, 4.0, 1.75, 2.5, 4.75)
    assert math.isclose(r.std, 4.082483, rel_tol=1e-6)


def test_describe_and_value_counts(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "v string")
    r = describe_categorical(df).first()
    assert (r.n, r.n_unique, r.top, r.freq) == (5, 3, "a", 2)
    got = [(r.value, r.n, r.rank) for r in value_counts(df, "v", "t").orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]
    assert value_counts(df.limit(0), "v", "t").count() == 0


def test_values_are_ranked_by_many_tasks(spark):
    # Made-up values: numbers whose text sorts differently, and some that stand more often.
    df = spark.range(2000).selectExpr("id % 1500 - 700 AS v")
    by_value = value_counts(df, "v", "t", by_value=True).collect()
    assert sorted((r.rank, r.value) for r in by_value) == [(i + 1, str(i - 700)) for i in range(1500)]
    by_count = value_counts(df, "v", "t")
    n = {i - 700: 2 if i < 500 else 1 for i in range(1500)}
    wanted = sorted((-k, str(v)) for v, k in n.items())
    assert [(-r.n, r.value) for r in sorted(by_count.collect(), key=lambda r: r.rank)] == wanted
    assert by_count.groupBy(F.spark_partition_id()).count().count() > 1


def test_uniqueness_counts_null_as_value(spark):
    a = spark.createDataFrame([("a",), (None,)], "c string")
    b = spark.createDataFrame([("a",), (None,), (None,)], "c string")
    assert key_uniqueness(a, ["c"], "t").first().is_unique is True
    assert key_uniqueness(b, ["c"], "t").first().is_unique is False


def test_duplicate_key_count(spark):
    df = spark.createDataFrame([("r1", "o1")] * 3 + [("r1", "o2")] + [(None, "o3")] * 2, "r string, o string")
    assert duplicate_key_count(df, ["r", "o"], "t").first().n_duplicates == 3


def test_date_range_skips_nulls(spark):
    df = spark.createDataFrame([("2018-01-05 00:00:00", None), ("2018-01-02 00:00:00", "2018-01-09 00:00:00")], "a string, b string")
    df = df.select(*[F.col(c).cast("timestamp_ntz").alias(c) for c in "ab"])
    r = date_range(df, ["a", "b"], "t").first()
    assert (str(r.min_ts), str(r.max_ts)) == ("2018-01-02 00:00:00", "2018-01-09 00:00:00")


def test_histogram_edges(spark):
    s = spark.createDataFrame([("x", v) for v in (0.0, 1.0, 2.0, 10.0)] + [("y", 3.0), ("y", 3.0)], "column_name string, value double")
    got = histogram(s, {"x": 5, "y": 2}).orderBy("column_name", "bin").collect()
    assert [r.n for r in got if r.column_name == "x"] == [2, 1, 0, 0, 1]
    y = [r for r in got if r.column_name == "y"]
    assert [r.n for r in y] == [0, 2] and y[0].lower_edge == 2.5 and y[-1].upper_edge == 3.5


def test_distance_is_null_where_a_coordinate_is_missing(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (0.0, 0.0, 0.0, 0.0), (None, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, None)],
                               "a double, b double, c double, d double")
    half_way_round, none, *missing = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert math.isclose(half_way_round, math.pi * 6371.0) and none == 0 and missing == [None, None]


def test_volume_null_factor_and_timestamp_text(spark):
    df = spark.createDataFrame([(2, 3, 4), (2, None, 4)], "l long, h long, w long")
    assert [r[0] for r in df.select(product_volume("l", "h", "w")).collect()] == [24, None]
    t = spark.createDataFrame([("2018-11-04 00:00:00",), ("junk",), ("2018-02-30 00:00:00",)], "s string")
    got = [r[0] for r in t.select(parse_timestamp_text("s").cast("string")).collect()]
    assert got == ["2018-11-04 00:00:00", None, None]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=60),
       st.sampled_from([1, 2, 3]))
def test_exact_quantiles_match_numpy(spark, values, groups):
    rows = [(i % groups, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, v long")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"], partitions=4).collect()}
    for g in range(groups):
        vals = [v for k, v in rows if k == g and v is not None]
        if not vals:
            assert g not in got
            continue
        want = np.quantile(np.array(vals, dtype=float), probs)
        assert got[g].n == len(vals)
        for i, w in enumerate(want):
            assert math.isclose(got[g][f"q{i}"], w, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), min_size=1, max_size=40))
def test_keep_first_matches_python(spark, rows):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)], f"k string, v int, {POSITION} long")
    expected = {}
    for i, (k, v) in enumerate(rows):
        expected.setdefault(k, (v, i))
    got = {r.k: (r.v, r[POSITION]) for r in keep_first(df, "k").collect()}
    assert got == expected


@SETTINGS
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=80), st.integers(1, 12))
def test_histogram_matches_numpy(spark, values, bins):
    s = spark.createDataFrame([("x", v) for v in values], "column_name string, value double")
    got = [r.n for r in histogram(s, {"x": bins}).orderBy("bin").collect()]
    assert got == list(np.histogram(np.array(values), bins=bins)[0])


@SETTINGS
@given(st.lists(st.integers(0, 30), min_size=1, max_size=50, unique=True))
def test_global_index_is_rank(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r.k: r["index"] for r in global_index(df, ["k"], partitions=3).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_mean_at_latest_ignores_null_times(spark):
    df = spark.createDataFrame([("o", None, 1), ("o", 2, 3), ("o", 2, 5), ("p", None, 4)], "k string, t int, v int")
    assert {r.k: r.m for r in mean_at_latest(df, "k", "t", "v", "m").collect()} == {"o": 4.0}


def test_csv_dialect_round_trip(spark):
    from tessera.sources.csv import read_csv_export
    folder = tempfile.mkdtemp(prefix="tessera-csv-")
    # Made-up export: BOM, CRLF, a quoted field with doubled quotes and a line break, NA, a zip with a leading zero.
    text = ("﻿seller_id,seller_zip_code_prefix,seller_city,seller_state\r\n"
            "s1,01037,\"say \"\"hi\"\"\r\nthere\",SP\r\n"
            "s2,NA,NA,RJ")
    with open(f"{folder}/part-0.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = read_csv_export(spark, folder, "sellers").orderBy("seller_id").collect()
    # The CSV parser normalises a line break inside quotes to LF.
    assert [tuple(r) for r in rows] == [("s1", 1037, 'say "hi"\nthere', "SP", None),
                                        ("s2", None, None, "RJ", None)]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 20), st.integers(0, 3)),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])))
def test_sequence_within_group_matches_python(spark, rows):
    from tessera.operators.windows import sequence_within_group
    df = spark.createDataFrame(rows, "g string, t int, v int")
    got = {(r.g, r.t): (r.prev_v, r.cum_v, r.is_first)
           for r in sequence_within_group(df, "g", ["t"], previous=["v"], running_sum=["v"], partitions=4).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        seq = sorted((t, v) for k, t, v in rows if k == g)
        total, prev = 0, None
        for i, (t, v) in enumerate(seq):
            total += v
            expected[(g, t)] = (prev, total, i == 0)
            prev = v
    assert got == expected


def test_source_position_across_part_files(spark):
    from tessera.sources.position import with_source_position
    folder = tempfile.mkdtemp(prefix="tessera-parts-")
    # Three part files written in order; positions continue from one file to the next.
    for i, rows in enumerate([[("a",), ("b",)], [("c",)], [("d",), ("e",), ("f",)]]):
        spark.createDataFrame(rows, "v string").coalesce(1).write.mode("append").parquet(f"{folder}/t")
    got = sorted((r[POSITION], r.v) for r in with_source_position(spark.read.parquet(f"{folder}/t")).collect())
    import os
    files = sorted(f for f in os.listdir(f"{folder}/t") if f.endswith(".parquet"))
    expected_order = []
    for f in files:
        expected_order += [r.v for r in spark.read.parquet(f"{folder}/t/{f}").collect()]
    assert [v for _, v in got] == expected_order
    assert [p for p, _ in got] == list(range(6))


def test_naive_timestamps_ignore_the_session_zone(spark):
    """Wall-clock times that fall in a daylight-saving gap of the session zone
    (the test session runs in America/Sao_Paulo) keep their text and differences."""
    from tessera.functions.scalar import (days_between, micros_to_ntz, month_text, ntz_to_micros,
                                          seconds_between, timestamp_text)
    from tessera.sources.csv import read_csv_export, write_csv_export
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Sao_Paulo"
    df = spark.createDataFrame([("2017-10-15 00:30:00", "2017-10-16 16:24:45")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    r = df.select(timestamp_text("a").alias("t"), month_text("a").alias("m"),
                  seconds_between("a", "b").alias("s"), days_between("b", "a").alias("d"),
                  micros_to_ntz(ntz_to_micros("a")).alias("back")).first()
    assert (r.t, r.m, r.s) == ("2017-10-15 00:30:00", "2017-10", 143685.0)
    assert math.isclose(r.d, -143685.0 / 86400)
    assert str(r.back) == "2017-10-15 00:30:00"
    folder = tempfile.mkdtemp(prefix="tessera-gap-")
    orders = df.select(F.lit("o1").alias("order_id"), F.lit("c1").alias("customer_id"),
                       F.lit("delivered").alias("order_status"), F.col("a").alias("order_purchase_timestamp"),
                       *[F.col("b").alias(c) for c in ["order_approved_at", "order_delivered_carrier_date",
                                                        "order_delivered_customer_date", "order_estimated_delivery_date"]])
    write_csv_export(orders, folder + "/o")
    back = read_csv_export(spark, folder + "/o", "market_orders").first()
    assert str(back.order_purchase_timestamp) == "2017-10-15 00:30:00"


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", "z"])), max_size=8),
       st.lists(st.sampled_from(["a", "b", "c", "d", None]), min_size=1, max_size=20))
def test_translate_values_matches_dict_replace(spark, lookup, values):
    table = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(lookup)] or [("_", "_", 0)],
                                  f"k string, v string, {POSITION} long")
    if not lookup:
        table = table.where(F.lit(False))
    mapping = dict(lookup)  # later duplicates overwrite earlier ones
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "c string, i int")
    got = [r.c for r in translate_values(df, "c", table, "k", "v").orderBy("i").collect()]
    assert got == [mapping.get(v, v) if v is not None else None for v in values]


def test_exact_quantiles_count_a_hot_value_once(spark):
    rows = [(1.0,)] * 950 + [(float(v),) for v in range(2, 52)]
    df = spark.createDataFrame(rows, "v double")
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.97], partitions=4).first()
    assert [got.q0, got.q1, got.q2] == list(np.quantile([r[0] for r in rows], [0.25, 0.5, 0.97]))


def test_timestamp_text_with_a_line_feed_is_no_timestamp(spark):
    df = spark.createDataFrame([("2017-01-01 00:00:00",), ("2017-01-01 00:00:00\n",)], "t string")
    assert [r[0] for r in df.select(F.col("t").rlike(TIMESTAMP_TEXT_REGEX)).collect()] == [True, False]
