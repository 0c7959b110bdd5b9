"""Loading jobs: counts against SQL, laws of idempotence and restart, and
equality with the batch models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import loads, star, star_sql
from tessera.schemas import RAW_TABLES
from tessera.sources.csv import read_csv_export, read_csv_fields
from tessera.sources.position import POSITION, number_rows
from tests.conftest import assert_same_rows, duck, rows_of_spark


def _multiset(df):
    from collections import Counter
    return Counter(rows_of_spark(df))


def test_load_raw_tables_counts(spark, sf01):
    got = {r.table_name: r for r in loads.load_raw_tables(spark, sf01).collect()}
    con = duck(sf01)
    for t, r in got.items():
        n = con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        assert r.n_rows == n == r.n_valid + r.n_rejected
    rejected = con.execute(
        "SELECT count(*) FROM order_reviews WHERE NOT regexp_full_match(review_creation_date, "
        "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') OR try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NULL "
        "OR (review_answer_timestamp IS NOT NULL AND (NOT regexp_full_match(review_answer_timestamp, "
        "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') OR try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL))"
    ).fetchone()[0]
    assert got["order_reviews"].n_rejected == rejected


def test_build_star_schema_reconciliation(spark, sf01):
    got = {r.table_name: (r.n_rows, r.n_columns) for r in loads.build_star_schema(spark, sf01).collect()}
    assert [got[k][1] for k in ["order_items", "market_orders", "geolocation_cleaned", "dim_customers",
                                "dim_sellers", "dim_products", "payments_agg", "latest_review_scores",
                                "fact_order_items"]] == [7, 8, 5, 8, 7, 10, 3, 2, 20]
    con = duck(sf01)
    assert got["fact_order_items"][0] == con.execute(
        star_sql.with_ctes(star_sql.STAR_CTES, body="SELECT count(*) FROM fact_order_items")).fetchone()[0]
    # A rerun replaces the outputs.
    again = {r.table_name: (r.n_rows, r.n_columns) for r in loads.build_star_schema(spark, sf01).collect()}
    assert again == got


def test_fact_by_purchase_month_sums_to_fact(spark, sf01):
    parts = loads.fact_by_purchase_month(spark, sf01)
    fact = star.fact_order_items(spark, sf01)
    assert parts.agg(F.sum("n_rows")).first()[0] == fact.count()
    assert_same_rows(parts, star_sql.with_ctes(star_sql.STAR_CTES, body=
                     "SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS n_rows "
                     "FROM fact_order_items GROUP BY 1"), sf01)


def _few_days(spark, source, folder, days, extra=None):
    """A copy of the raw tables with the orders of the first ``days`` purchase days."""
    for name in RAW_TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "market_orders":
            day = F.to_date("order_purchase_timestamp")
            first = [r[0] for r in df.select(day).where(day.isNotNull()).distinct().orderBy(day).limit(days).collect()]
            df = df.where(day.isin(first))
            ids = [r[0] for r in df.select("order_id").distinct().collect()]
        elif name == "order_items":
            df = df.where(F.col("order_id").isin(ids))
            df = df.unionByName(df.orderBy("order_id").limit(1)) if extra else df
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_incremental_fact_load_resumes_and_takes_late_rows(spark, sf001, tmp_path, monkeypatch):
    folder = str(tmp_path)
    _few_days(spark, sf001, folder, 12)
    real, copied = loads._replace_day, []

    def fails_at_fifth(stage, target, day):
        copied.append(day)
        if len(copied) == 5:
            raise RuntimeError("made-up failure")
        real(stage, target, day)

    monkeypatch.setattr(loads, "_replace_day", fails_at_fifth)
    with pytest.raises(RuntimeError):
        loads.incremental_fact_load(spark, folder, concurrent_days=1)
    first = copied[:4]

    def counted(stage, target, day):
        copied.append(day)
        real(stage, target, day)

    monkeypatch.setattr(loads, "_replace_day", counted)
    copied.clear()
    full = loads.incremental_fact_load(spark, folder)
    expected = star.fact_order_items(spark, folder)
    assert not set(first) & set(copied)
    assert _multiset(full.select(*expected.columns)) == _multiset(expected)
    # One more item of a committed day: that day alone is loaded again.
    _few_days(spark, sf001, folder, 12, extra=True)
    spark.catalog.clearCache()
    copied.clear()
    late = loads.incremental_fact_load(spark, folder)
    expected = star.fact_order_items(spark, folder)
    assert len(copied) == 1
    assert _multiset(late.select(*expected.columns)) == _multiset(expected)


def test_bad_creation_date_leaves_the_scores_alone(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for name in RAW_TABLES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "order_reviews":  # made-up bad dates
            df = df.withColumn("review_creation_date", F.lit("no date"))
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    got = {r.table_name: r.n_rows for r in loads.build_star_schema(spark, folder).collect()}
    assert got["latest_review_scores"] == star.latest_review_scores(spark, sf001).count() > 0


def test_csv_export_with_other_fields(spark, tmp_path):
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
    (tmp_path / "rows.csv").write_text(f"{header}\na,1,x,S\nb,2,y\nc,3,z,S,more\nd,no,z,S\n")
    got = {r.seller_id: r._reject_reason for r in read_csv_export(spark, f"{tmp_path}/rows.csv", "sellers").collect()}
    assert got == {"a": None, "b": "wrong number of fields", "c": "wrong number of fields",
                   "d": "seller_zip_code_prefix: cannot convert to int"}
    (tmp_path / "moved.csv").write_text("seller_state,more,seller_city,seller_zip_code_prefix,seller_id\nS,,x,1,a\n")
    assert [tuple(r) for r in read_csv_export(spark, f"{tmp_path}/moved.csv", "sellers").collect()] == [("a", 1, "x", "S", None)]
    (tmp_path / "short.csv").write_text("seller_id,seller_city,seller_zip_code_prefix\na,x,1\n")
    with pytest.raises(ValueError, match="seller_state"):
        read_csv_export(spark, f"{tmp_path}/short.csv", "sellers")


def test_csv_records_are_numbered_over_files(spark, tmp_path):
    # Made-up reviews: line breaks inside quotes start no record.
    header = "order_id,review_score,review_id,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"
    rows = [f'o{i},{i},r{i},"a\r\nb ""{i}""\n",,,' for i in range(5)]
    for name, part in (("b", rows[3:]), ("a", rows[:3])):
        (tmp_path / f"{name}.csv").write_text("\r\n".join([header, *part, ""]), newline="")
    got = number_rows(read_csv_fields(spark, str(tmp_path), "order_reviews")).collect()
    assert sorted((r[POSITION], r.order_id, r.review_comment_title.replace("\r", "")) for r in got) == [
        (i, f"o{i}", f'a\nb "{i}"\n') for i in range(5)]


def test_stable_surrogate_keys(spark, sf01):
    got = loads.stable_surrogate_keys(spark, sf01)
    rows = got.collect()
    keys = [r.seller_key for r in rows]
    assert len(keys) == len(set(keys))
    con = duck(sf01)
    n = con.execute("SELECT count(*) FROM sellers").fetchone()[0]
    first = con.execute(
        "SELECT seller_id, pos, seller_zip_code_prefix, seller_city, seller_state FROM "
        "(SELECT *, row_number() OVER () - 1 AS pos FROM sellers) "
        "QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY pos) = 1 ORDER BY pos").fetchall()
    half = n // 2
    old = {sid: pos + 1 for sid, pos, *_ in first if pos < half}
    top = max(old.values())
    new = [sid for sid, pos, *_ in first if pos >= half]
    expected = dict(old)
    expected.update({sid: top + i + 1 for i, sid in enumerate(new)})
    assert {r.seller_id: r.seller_key for r in rows} == expected
    attrs = {sid: tuple(a) for sid, pos, *a in first}
    assert {r.seller_id: (r.seller_zip_code_prefix, r.seller_city, r.seller_state) for r in rows} == attrs


def test_upsert_order_snapshot_equals_whole_table_snapshot(spark, sf01):
    got = loads.upsert_order_snapshot(spark, sf01)
    assert_same_rows(got, star_sql.with_ctes(star_sql.ORDER_SNAPSHOT_CTE.replace(
        "WHERE order_id IS NOT NULL", ""), body="SELECT * FROM orders_now"), sf01)


def test_merge_latest_twice_changes_nothing(spark):
    snap = spark.createDataFrame([("a", 1, 0), (None, 2, 1)], f"k string, v int, {POSITION} long")
    batch = spark.createDataFrame([("a", 5, 2), ("b", 6, 3), ("a", 7, 4), (None, 8, 5)],
                                  f"k string, v int, {POSITION} long")
    once = loads.merge_latest(snap, batch, "k")
    twice = loads.merge_latest(once, batch, "k")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert {(r.k, r.v) for r in once.collect()} == {("a", 7), ("b", 6), (None, 8)}


def test_scd2_history(spark):
    # Made-up buyer records: a person moves and moves back; another never moves.
    records = spark.createDataFrame(
        [("c1", "p1", 1000, "x", "S1"), ("c2", "p1", 2000, "y", "S1"), ("c3", "p1", 1000, "x", "S1"),
         ("c4", "p2", 3000, "z", "S2"), ("c5", "p2", 3000, "z", "S2")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string")
    first = spark.createDataFrame(
        [("c1", "2017-01-01 00:00:00"), ("c2", "2017-02-01 00:00:00"), ("c3", "2017-03-01 00:00:00"),
         ("c4", "2017-01-05 00:00:00"), ("c5", "2017-01-06 00:00:00")], "customer_id string, t string"
    ).select("customer_id", F.col("t").cast("timestamp_ntz").alias("valid_time"))
    rows = sorted(loads.scd2_history(records, first).collect(), key=lambda r: (r.customer_unique_id, r.version))
    got = [(r.customer_unique_id, r.version, r.customer_zip_code_prefix, str(r.valid_from)[:10],
            None if r.valid_to is None else str(r.valid_to)[:10], r.is_current) for r in rows]
    assert got == [("p1", 1, 1000, "2017-01-01", "2017-02-01", False),
                   ("p1", 2, 2000, "2017-02-01", "2017-03-01", False),
                   ("p1", 3, 1000, "2017-03-01", None, True),
                   ("p2", 1, 3000, "2017-01-05", None, True)]


def test_ingest_csv_exports_round_trip(spark, sf01):
    got = {r.table_name: r for r in loads.ingest_csv_exports(spark, sf01).collect()}
    con = duck(sf01)
    tokens = "('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN')"
    from tessera.schemas import RAW_TABLES, raw_schema
    for t in RAW_TABLES:
        n = con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        texts = [f.name for f in raw_schema(t).fields if f.dataType.simpleString() == "string"]
        cond = " OR ".join(f"{c} IN {tokens}" for c in texts) or "false"
        odd = con.execute(f"SELECT count(*) FROM {t} WHERE {cond}").fetchone()[0]
        assert got[t].n_written == n and got[t].n_read == n, t
        assert got[t].n_equal == n - odd, t


def test_round_trip_counts_need_no_join(spark, sf001, capsys):
    loads.ingest_csv_exports(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Join" not in plan


def test_scd2_matches_sql(spark, sf01):
    from tessera.plans import loads_sql
    assert_same_rows(loads.scd2_customer_addresses(spark, sf01), loads_sql.SCD2_CUSTOMER_ADDRESSES_SQL, sf01)
