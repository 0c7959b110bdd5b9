"""Operators that look at a corpus as a whole: ranked search, source divergence and shards."""

from __future__ import annotations

import collections
import math
import random
import re
import zlib

import pytest

from tessera.llm import divergence, search, shards
from tessera.llm.files import new_folder

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# Made-up texts: nulls, blanks, letters beyond ASCII, equal texts and one very long one.
WORDS = ["Ab", "cd", "éa", "É", "x1", "1", "漢字", "the", "THE", "of", "rare", "q"]


def made_up(n: int, seed: int) -> list[str | None]:
    pick = random.Random(seed)
    texts = [pick.choice(" ,-\n").join(pick.choices(WORDS, range(1, 13), k=pick.randint(1, 30))) for _ in range(n)]
    return [None, "", " ?! ", *texts, *texts[:n // 3], texts[0] * 200]


def wanted_ranks(texts, items, k):
    found = [re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for t in texts]
    n_docs, n_terms = sum(map(bool, found)), sum(map(len, found))
    counts = [collections.Counter(f) for f in found]
    for item, text in items:
        scores = collections.Counter()
        for term in re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)):
            df = sum(term in c for c in counts)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, c in enumerate(counts):
                if c[term]:
                    m = 25 + 75 * len(found[i]) * n_docs // n_terms
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


@pytest.mark.parametrize("limits", [{}, {"QUERY_BYTES": 20, "BLOCK_TERMS": 50}])
def test_best_documents_equal_scoring_all(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    texts = made_up(60, 1)
    items = [(1, "the rare q"), (2, None), (3, "É ab ab 漢字"), (4, "nowhere"), (5, "of of the the x1"), (None, "cd")]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = search.best_documents(docs, queries, k=4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == set(wanted_ranks(texts, items, 4))
    assert search.best_documents(docs.limit(0), queries).count() == search.best_documents(docs, queries.limit(0)).count() == 0


def wanted_divergence(rows, least, top):
    holding, used = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in ((x or "" for x in r) for r in rows):
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        used[lang, source].update(terms)
        holding[lang].update(set(terms))

    def shares(counts, terms):
        total = sum(counts[t] for t in terms)
        return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms}

    for lang, source in used:
        terms = [t for t, n in holding[lang].items() if n >= least]
        p = shares(used[lang, source], terms)
        q = shares(sum((c for (x, _), c in used.items() if x == lang), collections.Counter()), terms)
        pairs = []
        for other in (s for x, s in used if x == lang and s != source):
            o = shares(used[lang, other], terms)
            pairs.append((-sum((p[t] - o[t])**2 // (p[t] + o[t]) for t in terms), other))
        marks = sorted((-((p[t] - q[t])**2 // (p[t] + q[t])), t) for t in terms if used[lang, source][t] and p[t] > q[t])
        for part, found in (("pair", sorted(pairs)), ("term", marks[:top])):
            yield from ((lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("slice_bytes", [2 << 30, 2000])
def test_source_divergence_equals_dense_vectors(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(divergence, "SLICE_BYTES", slice_bytes)
    pick = random.Random(2)
    rows = [(t, pick.choice(["en", "fr", None]), pick.choice(["a", "a", "b", "c", None])) for t in made_up(80, 3)]
    rows += [("one two", "de", "a"), (None, "de", "b"), ("x", "", "b")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, size int")
    got = divergence.source_divergence(docs, least_docs=5, top_terms=3)
    assert sorted(map(tuple, got.collect())) == sorted(wanted_divergence(rows, 5, 3))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("range_bytes", [32 << 20, 300])
def test_shards_are_equal_in_size_and_hold_every_record(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(shards, "RANGE_BYTES", range_bytes)
    texts = made_up(300, 4)[:-1]
    # Made-up repeats: the key 7 has a third of all records; one key is null.
    rows = [(None if i == 5 else 7 if i % 3 == 0 else i - 100, t, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)
    got = shards.write_shards(docs, new_folder(spark, "shards"), 4).collect()
    assert collections.Counter((r.doc_id, r.text) for r in got) == collections.Counter(r[:2] for r in rows)
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append((r.slot, -10**9 if r.doc_id is None else r.doc_id, zlib.crc32((r.text or "").encode())))
    in_order = [x for shard in range(4) for x in sorted(slots[shard])]
    assert [x[0] for x in in_order] == [i for shard in range(4) for i in range(len(slots[shard]))]
    assert [x[1:] for x in in_order] == sorted(x[1:] for x in in_order)
    assert max(sizes.values()) - min(sizes.values()) <= 4 * max(len((t or "").encode()) + 1 for t in texts)
    assert shards.write_shards(docs.limit(0), new_folder(spark, "shards"), 4).count() == 0


def test_range_of_counts_the_bounds(spark):
    for n in range(6):
        bounds = [10 * i for i in range(n)]
        got = spark.range(-1, 52).withColumn("part", shards.range_of(shards.F.col("id").cast(shards.PLACE), bounds)).collect()
        assert all(r.part == sum(b <= r.id for b in bounds) for r in got)
