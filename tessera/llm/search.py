"""Ranked lexical search: the best documents of a corpus for each query.

Every task indexes the documents of its partition block by block and answers all
queries on each block, one term at a time and the rarest first.  A term's postings
add to one sum per document.  Once the terms to come could not lift a new document
to the k-th best partial sum, no further sums are begun; those there are go on
exactly.  The best documents of all tasks are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.files import stored
from tessera.llm.texts import STEP_ROWS, as_bytes

#: Letters and digits stay, A to Z in lower case; other ASCII characters become blanks.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of query text that are searched for in one pass over the corpus.
QUERY_BYTES = 4 << 20
#: Occurrences of query terms after which a task answers the queries on what it has indexed.
BLOCK_TERMS = 2_000_000
#: Tasks whose results are ranked together first.
TASKS_PER_GROUP = 200


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Queries:
    """Queries and the corpus statistics that their terms are weighted with."""

    def __init__(self, texts: list[bytes]):
        terms = [Counter(terms_of(t)) for t in texts]
        self.numbers = {t: i for i, t in enumerate(sorted(set().union(*terms)))}
        self.terms = [np.array([self.numbers[t] for t in found], np.int64) for found in terms]
        self.times = [np.array(list(found.values()), np.int64) for found in terms]

    def weigh(self, n_docs: int, n_terms: int, holding: dict[int, int]) -> None:
        """Take the corpus's documents with a term, its terms, and the documents ``holding`` each query term."""
        self.n_docs, self.n_terms = n_docs, n_terms
        df = np.array([holding.get(i, 0) for i in range(len(self.numbers))], np.int64)
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], np.int64)
        for i, found in enumerate(self.terms):
            rarest_first = np.lexsort((found, df[found]))
            self.terms[i], self.times[i] = found[rarest_first], self.times[i][rarest_first]


class Block:
    """The postings of some documents for the terms of ``queries``."""

    def __init__(self, queries: Queries, keys: list[int], lengths: list[int], terms: np.ndarray, docs: np.ndarray):
        self.keys = np.array(keys, np.int64)
        places, tf = np.unique(terms * len(keys) + docs, return_counts=True)
        term, self.docs = np.divmod(places, len(keys))
        self.starts = np.searchsorted(term, np.arange(len(queries.numbers) + 1))
        m = np.array([25 + 75 * n * queries.n_docs // queries.n_terms for n in lengths], np.int64)
        self.gains = queries.weights[term] * (10**9 * tf // (1000 * tf + 8 * m[self.docs]))
        self.most = np.zeros(len(queries.numbers), np.int64)
        np.maximum.at(self.most, term, self.gains)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and keys of the documents that may be among the ``k`` best, all with at least ``least``."""
        reach = np.cumsum((times * self.most[terms])[::-1])[::-1].tolist()
        sums, begun = np.zeros(len(self.keys), np.int64), None
        for term, n, reachable in zip(terms.tolist(), times.tolist(), reach):
            if begun is None and (reachable < least or reachable < sums.max() and reachable < kth(sums, k)):
                begun = np.flatnonzero(sums)
            docs = self.docs[self.starts[term]:self.starts[term + 1]]
            gains = self.gains[self.starts[term]:self.starts[term + 1]]
            if begun is None:
                sums[docs] += n * gains
            elif len(docs) and len(begun):
                at = np.minimum(np.searchsorted(docs, begun), len(docs) - 1)
                hit = docs[at] == begun
                sums[begun[hit]] += n * gains[at[hit]]
        good = np.flatnonzero(sums >= max(1, least, kth(sums, k)))
        return sums[good], self.keys[good]


def kth(values: np.ndarray, k: int) -> int:
    """The ``k``-th largest value, or 0 if there are fewer."""
    return int(np.partition(values, -k)[-k]) if len(values) >= k else 0


def _statistics(texts: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all terms, and how many documents hold each of the terms in ``numbers``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(numbers) + 2, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                for text in as_bytes(batch["text"].slice(at, STEP_ROWS)):
                    if found := terms_of(text):
                        holding[-2] += 1
                        holding[-1] += len(found)
                        holding[[numbers[t] for t in set(found) if t in numbers]] += 1
        term = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(holding[term])], ["term", "n"])

    # One row per query term of the pass, whatever the corpus.
    found = dict(texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return found.pop(len(numbers), 0), found.pop(len(numbers) + 1, 0), found


def _search(rows: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``query`` (its place), ``key`` and ``score`` of each task's ``k`` best documents per query."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.terms)
        keys, lengths, terms, docs, waiting = [], [], [], [], 0

        def answer() -> None:
            block = Block(queries, keys, lengths, np.concatenate(terms), np.concatenate(docs))
            for i, (found, times) in enumerate(zip(queries.terms, queries.times)):
                scores, ids = best[i]
                more, new = block.best(found, times, k, int(scores[-1]) if len(scores) == k else 0)
                scores, ids = np.r_[scores, more], np.r_[ids, new]
                first = np.lexsort((ids, -scores))[:k]
                best[i] = scores[first], ids[first]

        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                few = batch.slice(at, STEP_ROWS)
                words = [terms_of(t) for t in as_bytes(few["text"])]
                found = np.fromiter((n for w in words for n in map(queries.numbers.get, w, repeat(-1))), np.int64)
                doc = np.repeat(np.arange(len(keys), len(keys) + len(few)), [len(w) for w in words])
                terms.append(found[found >= 0])
                docs.append(doc[found >= 0])
                keys += few["key"].to_pylist()
                lengths += map(len, words)
                waiting += len(terms[-1])
                if waiting >= BLOCK_TERMS:
                    answer()
                    keys, lengths, terms, docs, waiting = [], [], [], [], 0
        if keys:
            answer()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best])),
             pa.array(np.concatenate([ids for _, ids in best])), pa.array(np.concatenate([s for s, _ in best]))],
            ["query", "key", "score"])

    return rows.mapInArrow(search, "query long, key long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
                   query_text: str = "text", query_key: str = "item_id") -> DataFrame:
    """The ``k`` best of ``docs`` for each of ``queries``: ``query_key``, ``rank`` from 1, ``key`` and ``score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A to
    Z in lower case.  A term weighs more the fewer documents hold it, and counts for
    more the shorter the document; all scores are whole numbers.  Equal scores rank by
    ascending ``key``, a non-null integer; rows with the same key rank one by one.
    Documents without a common term are left out, so a query may have fewer than ``k``
    rows, and a null or empty one has none.  Query rows with the same key make up one
    query, repeated rows counted once.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("query"), F.coalesce(query_text, F.lit("")).alias("text")).distinct()
    kind = asked.schema["query"].dataType.simpleString()
    arrow_type = to_arrow_type(asked.schema["query"].dataType)
    passes = 1 + (asked.select(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // QUERY_BYTES
    found = asked.sparkSession.createDataFrame([], f"query {kind}, key long, score long, task int")
    for i in range(passes):
        some = (asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i).groupBy("query")
                .agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")).collect())
        one_pass = Queries([r.text.encode() for r in some])
        n_docs, n_terms, holding = _statistics(rows.select("text"), one_pass.numbers)
        if not holding:
            continue
        one_pass.weigh(n_docs, n_terms, holding)
        names = pa.table([pa.array(range(len(some)), pa.int64()), pa.array([r["query"] for r in some], arrow_type)],
                         ["place", "name"])
        best = stored(_search(rows, one_pass, k).withColumn("task", F.spark_partition_id()))
        named = best.join(F.broadcast(asked.sparkSession.createDataFrame(names)), F.col("query") == F.col("place"))
        found = found.unionByName(named.select(F.col("name").alias("query"), "key", "score", "task"))
    order = [F.desc("score"), F.asc("key")]
    # A task gives at most k rows a query; ranking groups of tasks first keeps every sort small.
    groups = Window.partitionBy("query", F.floor(F.col("task") / TASKS_PER_GROUP)).orderBy(*order)
    few = found.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= k)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")
