"""Data-quality checks against their SQL statements or a brute-force count."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tessera.plans import quality, quality_sql
from tests.conftest import assert_same_rows

EXACT = ["conflicting_id_versions", "orphan_references", "order_payment_reconciliation",
         "order_timeline_anomalies", "geolocation_outliers", "unmatched_locations",
         "unmapped_categories", "review_date_anomalies"]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, data_dir, name):
    job = getattr(quality, name)
    sql = getattr(quality_sql, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-7)


def _fold(s: str) -> str:
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.category(ch).startswith("M"))
    return " ".join(s.lower().split())


def test_zip_city_spelling_variants_brute_force(spark, sf01):
    t = pq.read_table(f"{sf01}/geolocation.parquet").to_pylist()
    rows, spell = defaultdict(int), defaultdict(set)
    for r in t:
        z, c = r["geolocation_zip_code_prefix"], r["geolocation_city"]
        if z is None or c is None:
            continue
        rows[z] += 1
        spell[z].add(c)
    expected = {z: (rows[z], len(s), len({_fold(x) for x in s})) for z, s in spell.items() if len(s) > 1}
    got = {r.zip_code_prefix: (r.n_rows, r.n_spellings, r.n_folded)
           for r in quality.zip_city_spelling_variants(spark, sf01).collect()}
    assert got == expected


def test_fold_text_on_odd_spellings(spark):
    # Made-up place names exercising accents, case and stray white space.
    df = spark.createDataFrame([("São  Paulo ",), ("sao paulo",), ("SÃO PAULO",), (None,)], "c string")
    from tessera.functions.scalar import fold_text
    got = [r[0] for r in df.select(fold_text("c")).collect()]
    assert got == ["sao paulo", "sao paulo", "sao paulo", None]
