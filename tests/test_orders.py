"""Payment allocation, the order backlog and recovered coordinates against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tessera.plans.locations import locate, recovered_coordinates
from tessera.plans.orders import item_payment_allocation, order_backlog_by_day
from tessera.plans.star import dim_customers, dim_sellers, payments_agg
from tessera.plans.warehouse import StarSchema


def cents(value) -> int:
    return round((value or 0) * 100)


def shares(total: int, items: list[tuple[int, int]]) -> dict[int, int]:
    """``total`` cents over (id, value) items by the largest cut-off fractions."""
    weights = dict(items) if any(v for _, v in items) else {i: 1 for i, _ in items}
    exact = {i: Fraction(total * w, sum(weights.values())) for i, w in weights.items()}
    given = {i: math.floor(x) for i, x in exact.items()}
    for i in sorted(exact, key=lambda i: (given[i] - exact[i], i))[:total - sum(given.values())]:
        given[i] += 1
    return given


def test_payments_are_split_to_the_cent(spark, data_dir):
    assert shares(1000, [(1, 5), (2, 5), (3, 5)]) == {1: 334, 2: 333, 3: 333}
    items = defaultdict(list)
    for r in StarSchema(spark, data_dir).raw("order_items").distinct().collect():
        items[r.order_id].append((r.order_item_id, cents(r.price) + cents(r.freight_value)))
    totals = {r.order_id: cents(r.total_payment_value) for r in payments_agg(spark, data_dir).collect()}
    want = Counter((o, None, None, t) for o, t in totals.items() if o not in items)
    for order, rows in items.items():
        given = shares(totals[order], rows) if order in totals else {}
        want.update((order, i, value, given.get(i)) for i, value in rows)
    got = Counter((r.order_id, r.order_item_id, None if r.item_value is None else cents(r.item_value),
                   None if r.paid_value is None else cents(r.paid_value)) for r in item_payment_allocation(spark, data_dir).collect())
    assert got == want


def test_backlog_equals_counting_every_day(spark, sf001):
    orders = [r for r in StarSchema(spark, sf001).orders().collect() if r.order_status not in ("canceled", "unavailable")
              and (r.order_status != "delivered" or r.order_delivered_customer_date)]
    days = [r.order_purchase_timestamp.date() for r in orders]
    want, day = [], min(days)
    while day <= max(days):
        midnight = dt.datetime.combine(day + dt.timedelta(1), dt.time())
        done, n = lambda t: t is not None and t < midnight, Counter()
        for r in orders:
            if done(r.order_purchase_timestamp):
                state = (3 if done(r.order_delivered_customer_date) else 2 if done(r.order_delivered_carrier_date)
                         else 1 if done(r.order_approved_at) else 0)
                n[state] += 1
                n["late"] += state != 3 and done(r.order_estimated_delivery_date)
        want.append((day, n[0], n[1], n[2], n[3], n["late"]))
        day += dt.timedelta(1)
    assert sorted(map(tuple, order_backlog_by_day(spark, sf001).collect())) == want


def fold(s):
    letters = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.category(c).startswith("M"))
    return " ".join(letters.lower().split())


def test_coordinates_are_recovered_level_by_level(spark, data_dir):
    points = StarSchema(spark, data_dir).raw("geolocation").distinct().collect()
    by_level = defaultdict(list)
    for zip_code, lat, lng, city, state in points:
        for key in (("exact", zip_code, city, state), ("folded", zip_code, fold(city), state), ("zip", zip_code)):
            if None not in key:
                by_level[key].append((lat, lng))
    got = {(r.dimension_name, r.id): r for r in recovered_coordinates(spark, data_dir).collect()}
    n = 0
    for name, job, prefix in (("dim_customers", dim_customers, "customer"), ("dim_sellers", dim_sellers, "seller")):
        for row in job(spark, data_dir).collect():
            zip_code, city, state = (row[f"{prefix}_{c}"] for c in ("zip_code_prefix", "city", "state"))
            keys = [("exact", zip_code, city, state), ("folded", zip_code, city and fold(city), state), ("zip", zip_code)]
            key = next((k for k in keys if k in by_level), ("none",))
            found, n = got[name, row[f"{prefix}_id"]], n + 1
            assert found.match_level == key[0] and (row.lat is not None) == (key[0] == "exact")
            if key[0] != "none":
                lats, lngs = zip(*by_level[key])
                assert (found.lat, found.lng) == pytest.approx((sum(lats) / len(lats), sum(lngs) / len(lngs)))
    assert n == len(got)


def test_spelling_does_not_change_the_level(spark):
    # Made-up places, each spelt in several ways.
    geolocation = spark.createDataFrame([(1, 1.0, 2.0, "são paulo", "S"), (1, 1.0, 2.0, "são paulo", "S"), (1, 3.0, 4.0, "other", None)],
                                        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
                                        "geolocation_city string, geolocation_state string")
    places = spark.createDataFrame([(1, c, "S") for c in ("são paulo", "SAO  Paulo ", "São paulo", "saopaulo", None)] + [(2, "x", "S")],
                                   "zip int, city string, state string")
    assert [r.match_level for r in locate(places, geolocation).orderBy("zip", "city").collect()] == [
        "zip", "folded", "folded", "zip", "exact", "none"]
