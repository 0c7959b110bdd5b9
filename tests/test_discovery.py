"""References between columns, complaint words and the development copy against plain loops."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from tessera.plans.discovery import discover_references, review_complaint_words
from tessera.plans.quality import RELATIONSHIPS, orphan_references
from tessera.plans.subset import referential_subset
from tessera.schemas import RAW_TABLES
from tessera.session import job_dir
from tessera.sources.position import POSITION
from tessera.sources.tables import read_raw


def test_references_equal_comparing_all_columns(spark, data_dir):
    columns = {}
    for name, df in read_raw(spark, data_dir).items():
        rows = df.collect()
        for column, kind in df.dtypes:
            if kind in ("string", "int", "bigint"):
                columns[name, column, kind == "string"] = Counter(r[column] for r in rows if r[column] is not None)
    want = {}
    for a, values in columns.items():
        for b, others in columns.items():
            found = values.keys() & others.keys()
            if a != b and a[2] == b[2] and found:
                want[*a[:2], *b[:2]] = (len(values), len(found), sum(n for v, n in values.items() if v not in others))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in discover_references(spark, data_dir).collect()}
    assert got == want
    for r in orphan_references(spark, data_dir).collect():
        parent_column = next(p for c, col, t, p in RELATIONSHIPS if (c, col, t) == (r.child_table, r.child_column, r.parent_table))
        assert got[r.child_table, r.child_column, r.parent_table, parent_column][2] == r.n_orphans


def test_complaint_words_equal_counting_by_hand(spark, data_dir):
    counts, totals = defaultdict(Counter), Counter()
    for r in read_raw(spark, data_dir, ["order_reviews"])["order_reviews"].collect():
        text = unicodedata.normalize("NFD", "\n".join(t for t in (r.review_comment_title, r.review_comment_message) if t))
        text = "".join(c for c in text if not unicodedata.category(c).startswith("M")).lower()
        words = set("".join(c if unicodedata.category(c).startswith("L") else " " for c in text).split())
        for word in words:
            counts[word][r.review_score <= 2] += 1
        totals[r.review_score <= 2] += bool(words)
    odds = lambda n, total: math.log((n + 0.5) / (total - n + 0.5))
    want = {w: (c[True], c[False], pytest.approx(odds(c[True], totals[True]) - odds(c[False], totals[False]))) for w, c in counts.items()}
    assert {r.word: tuple(r)[1:] for r in review_complaint_words(spark, data_dir).collect()} == want


def test_copy_keeps_every_reference_and_the_order_of_rows(spark, data_dir):
    listed = defaultdict(list)
    for r in referential_subset(spark, data_dir).collect():
        listed[r.table_name].append(r.source_position)
    raw = {n: [r for r in df.orderBy(POSITION).collect()] for n, df in read_raw(spark, data_dir, position=True).items()}
    copy = {n: df.orderBy(POSITION).collect() for n, df in read_raw(spark, job_dir(spark, "referential_subset", data_dir), position=True).items()}
    for name in RAW_TABLES:
        assert [r[:-1] for r in copy[name]] == [raw[name][at][:-1] for at in sorted(listed[name])]
    persons = {r.customer_unique_id for r in raw["order_customers"]} - {None}
    drawn = {r.customer_unique_id for r in copy["order_customers"]}
    assert abs(len(drawn) - 0.05 * len(persons)) <= 1.1 * math.sqrt(len(persons)) + 1
    assert len(copy["order_customers"]) == sum(r.customer_unique_id in drawn for r in raw["order_customers"])
    values = lambda tables, table, column: {r[column] for r in tables[table]} - {None}
    ids = values(copy, "order_customers", "customer_id")
    assert len(copy["market_orders"]) == sum(r.customer_id in ids for r in raw["market_orders"])
    links = [*RELATIONSHIPS, ("products", "product_category_name", "category_translation", "product_category_name"),
             ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
             ("order_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix")]
    for child, column, parent, key in links:
        assert values(copy, child, column) & values(raw, parent, key) <= values(copy, parent, key)
