"""The sales cube and product recommendations against plain loops."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tessera.plans.analytics import monthly_gmv
from tessera.plans.cube import DIMENSIONS, distinct_per_subtotal, sales_cube
from tessera.plans.recommend import product_recommendations, similar_products
from tessera.plans.warehouse import StarSchema


def test_cube_equals_grouping_the_fact_sixteen_times(spark, data_dir):
    star = StarSchema(spark, data_dir)
    customers, sellers, products = ({r[0]: r for r in df.collect()} for df in (star.dim_customers(), star.dim_sellers(), star.dim_products()))
    groups = defaultdict(lambda: [0, set(), set(), 0])
    for f in star.fact_order_items().collect():
        buyer, seller, product = customers.get(f.customer_key), sellers.get(f.seller_key), products.get(f.product_key)
        month = f.order_purchase_timestamp and f.order_purchase_timestamp.strftime("%Y-%m")
        values = (month, buyer and buyer.customer_state, seller and seller.seller_state, product and product.product_category_name)
        for n in range(5):
            for subset in combinations(range(4), n):
                total = groups[",".join(DIMENSIONS[i] for i in subset), *(v if i in subset else None for i, v in enumerate(values))]
                total[0] += 1
                total[1].add(f.order_id)
                total[2].add(buyer and buyer.customer_unique_id)
                total[3] += round((f.price or 0) * 100) + round((f.freight_value or 0) * 100)
    want = {k: (n, len(o - {None}), len(p - {None}), cents) for k, (n, o, p, cents) in groups.items()}
    rows = sales_cube(spark, data_dir).collect()
    got = {tuple(r)[:5]: (*tuple(r)[5:8], round(r.gmv * 100)) for r in rows}
    assert len(got) == len(rows) and got == want
    months = {(r.purchase_month, r.n_items, r.n_orders, r.gmv) for r in rows if r.grouped_by == "purchase_month" and r.purchase_month}
    assert months == {tuple(r) for r in monthly_gmv(spark, data_dir).collect()}


def test_distinct_counts_shuffle_rows_twice_only(spark):
    rows = spark.createDataFrame([("a", "b", 1)], "x string, y string, v int")
    plan = distinct_per_subtotal(rows, ["x", "y"], "v", "n")._jdf.queryExecution().executedPlan().toString()
    # Once to make them distinct, once per value; the third exchange moves counts.
    assert plan.count("Exchange") == 3


def test_distinct_counts_of_values_in_many_groups(spark):
    # Made-up rows: most values lie in several groups, many with nulls.
    random = Random(7)
    pick = lambda: random.choice([None, "a", "b", "c"])
    rows = [(pick(), pick(), pick(), pick(), random.choice([None, *range(60)])) for _ in range(400)]
    df = spark.createDataFrame(rows, "w string, x string, y string, z string, v int")
    want = defaultdict(set)
    for *values, v in rows:
        for n in range(5):
            for subset in combinations(range(4), n):
                want[",".join("wxyz"[i] for i in subset), *(x if i in subset else None for i, x in enumerate(values))].add(v)
    counts = distinct_per_subtotal(df, list("wxyz"), "v", "n")
    assert {tuple(r)[:5]: r.n for r in counts.collect()} == {k: len(v - {None}) for k, v in want.items() if v != {None}}
    # Only the input and the counts are hashed, each before and after its exchange, not all values of every subtotal.
    assert counts._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 4


def most_similar(bought, n=10):
    buyers = defaultdict(set)
    for person, product in bought:
        buyers[product].add(person)
    of_person = defaultdict(set)
    for person, product in bought:
        of_person[person].add(product)
    rows = {}
    for a, persons in buyers.items():
        others = {b for p in persons for b in of_person[p]} - {a}
        common = {b: len(persons & buyers[b]) for b in others}
        ranked = sorted(others, key=lambda b: (-Fraction(common[b] ** 2, len(buyers[b])), -common[b], b))[:n]
        for position, b in enumerate(ranked, 1):
            rows[a, position] = (b, common[b], pytest.approx(common[b] / math.sqrt(len(persons) * len(buyers[b]))))
    return rows


def test_recommendations_equal_comparing_all_buyers(spark, data_dir):
    star = StarSchema(spark, data_dir)
    people = {r.customer_id: r.customer_unique_id for r in star.customer_records().collect()}
    person = {r.order_id: people.get(r.customer_id) for r in star.orders().collect()}
    bought = {(person.get(i.order_id), i.product_id) for i in star.raw("order_items").collect() if i.product_id}
    got = product_recommendations(spark, data_dir).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == most_similar({b for b in bought if b[0]})


def test_large_baskets_give_the_same_as_small_ones(spark):
    # Made-up purchases: three persons who buy much, and many who buy little.
    bought = {(f"big{i}", f"p{j:02}") for i, step in enumerate((1, 2, 3)) for j in range(0, 60, step)}
    bought |= {(f"s{i}", f"p{i * k % 70:02}") for i in range(90) for k in (1, 7, 11)}
    df = spark.createDataFrame(sorted(bought), "person string, product string")
    for large in (200, 15, 1):
        got = similar_products(df, large=large).collect()
        assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == most_similar(bought)
