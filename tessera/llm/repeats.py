"""Removal of passages that an earlier document has word for word.

A passage of ``WINDOW`` words holds a whole block of its first document if that is
cut into blocks of half the length.  So the blocks of all documents are indexed,
and every rolling run of that many words is looked up among them.  Around the
hits, whole windows are compared, and overlapping equal ones make up the longest
exact repeats.

The look-up deals with one key per word of the corpus.  Keys therefore travel in
packed columns, one row per shuffle bucket and batch of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.files import stored
from tessera.llm.texts import as_bytes, map_batches

WINDOW = 50

#: Odd multipliers: the bases of the two hash functions, and their mixing step.
BLOCK_BASE, WINDOW_BASE, MIX = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9

#: Bytes of a block's hash that the look-up goes by.  Chance hits are sorted out when whole windows are compared.
BLOCK_KEY = 5

DEALT = "bucket int, n int, keys binary, docs binary, places binary"


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in words], np.uint64)


def run_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of every run of ``length`` words, by the words' hashes: a polynomial in ``base``, mixed.

    Built by doubling, so each run is summed in log2(length) steps.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done = np.zeros(n, np.uint64), 0
    power, scale, sums, size = np.uint64(base), np.uint64(1), words, 1
    with np.errstate(over="ignore"):
        while size <= length:
            if length & size:
                out += sums[done:done + n] * scale
                scale, done = scale * power, done + size
            if 2 * size <= length:
                sums = sums[:-size] + sums[size:] * power
            power, size = power * power, 2 * size
        out ^= out >> np.uint64(31)
        out *= np.uint64(MIX)
    return out ^ out >> np.uint64(29)


def pack(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def deal(by: np.ndarray, buckets: int, keys: np.ndarray | None, docs: np.ndarray,
         places: np.ndarray, key_bytes: int = 8) -> pa.RecordBatch | None:
    """Entries (key, document, place) as a row per bucket; the hash ``by`` chooses the bucket.

    Of the keys the lowest ``key_bytes`` stay.
    """
    if not len(by):
        return None
    bucket = ((by >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, docs, places = bucket[order], docs[order], places[order].astype("<u4")
    keys = np.zeros(0, np.uint64) if keys is None else keys[order]
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    rows = [(int(bucket[a]), int(b - a), pack(keys[a:b])[:key_bytes * int(b - a)], pack(np.diff(docs[a:b], prepend=0)), pack(places[a:b]))
            for a, b in zip(starts, [*starts[1:], len(by)])]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
        pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "n", "keys", "docs", "places"])


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, where each group starts in it, and each group's size."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return order, starts, np.diff(starts, append=len(keys))


def settle_blocks(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a batch's runs, those found to be shared, and those to look up among all documents.

    A run that two documents of the batch have is shared.  Three of its places still
    go to the look-up, for the documents of other batches: one of the smallest
    document, one of the largest, and an indexed one.
    """
    order, starts, sizes = groups(keys)
    shared = np.minimum.reduceat(docs[order], starts) != np.maximum.reduceat(docs[order], starts)
    within = np.repeat(shared, sizes)
    found = np.sort(order[within])
    asked = [order[~within]]
    if len(found):
        k, d, unindexed = keys[found], docs[found], places[found] % (WINDOW // 2) != 0
        by_document, by_index = np.lexsort((d, k)), np.lexsort((unindexed, k))
        first = np.r_[True, np.diff(k[by_document]) != 0]
        asked.append(found[np.unique(np.r_[by_document[first], by_document[np.r_[first[1:], True]], by_index[first]])])
        # Inside an unbroken row of shared runs, every 25th place marks the same windows as all.
        joined = (np.diff(found) == 1) & (np.diff(places[found].astype(np.int64)) == 1)
        found = found[~(unindexed & np.r_[False, joined] & np.r_[joined, False])]
    return found, np.sort(np.concatenate(asked))


def settle_windows(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a batch's runs, those that an earlier document of the batch has too, and those to look up."""
    order, starts, sizes = groups(keys)
    repeated = docs[order] > np.repeat(np.minimum.reduceat(docs[order], starts), sizes)
    return np.sort(order[repeated]), np.sort(order[~repeated])


def deal_runs(docs: pa.Array, runs: list[np.ndarray], places: list[np.ndarray], buckets: int,
              settle: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
              key_bytes: int = 8) -> pa.RecordBatch | None:
    """The hashed runs of a batch of documents, dealt by their hash.

    Those that ``settle`` finds to match within the batch are dealt by their document
    instead, without keys.  So a run that very many documents have sends a few places
    per batch to its bucket, not all of them.
    """
    h, places = np.concatenate(runs), np.concatenate(places)
    if not len(h):
        return None
    docs = np.repeat(np.asarray(docs, np.int64), [len(r) for r in runs])
    found, asked = settle(h, docs, places)
    dealt = [deal(h[asked], buckets, h[asked], docs[asked], places[asked], key_bytes),
             deal_found(docs[found], places[found], buckets)]
    return pa.concat_batches([d for d in dealt if d is not None])


def deal_found(docs: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch | None:
    """Places that match, dealt by their document."""
    return deal(docs.astype(np.uint64) * np.uint64(MIX), buckets, None, docs, places)


def entries(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    return [(unpack(r["keys"].ljust(8 * r["n"], b"\0") if r["keys"] else b"", "<u8"), np.cumsum(unpack(r["docs"], "<i8")), unpack(r["places"], "<u4"))
            for r in batch.to_pylist()]


def joined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All dealt entries of a task."""
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.uint64),) * 3


def in_two_documents(docs: np.ndarray, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per group of equal runs: is one an indexed block, and does another document have it?"""
    indexed = np.logical_or.reduceat(places % (WINDOW // 2) == 0, starts)
    return np.where(indexed & (np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)), -1, 1 << 62)


def in_earlier_document(docs: np.ndarray, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(docs, starts)


def matches(dealt: DataFrame, after: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], buckets: int) -> DataFrame:
    """``key`` and ``places`` of the dealt hashes that match: those of documents above
    what ``after`` says for their group of equal hashes.

    A bucket holds an even share of all hashes, whatever the texts.  Rows without keys
    are matches already and pass through.
    """

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            settled = pc.equal(pc.binary_length(batch["keys"]), 0)
            if pc.any(settled).as_py():
                yield batch.filter(settled)
            parts += entries(batch.filter(pc.invert(settled)))
        keys, docs, places = joined(parts)
        if not len(keys):
            return
        order, starts, sizes = groups(keys)
        docs, places = docs[order], places[order]
        hit = docs > np.repeat(after(docs, places, starts), sizes)
        found = deal_found(docs[hit], places[hit], buckets)
        if found is not None:
            yield found

    def by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, docs, places = joined([e for batch in batches for e in entries(batch)])
        if not len(docs):
            return
        order = np.argsort(docs, kind="stable")
        docs, places = docs[order], places[order].astype(np.int32)
        first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
        ends = pa.array(np.r_[first, len(docs)].astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(docs[first]), pa.ListArray.from_arrays(ends, pa.array(places))],
                                         ["key", "places"])

    found = dealt.repartitionById(buckets, F.col("bucket")).mapInArrow(look_up, DEALT)
    return found.repartitionById(buckets, F.col("bucket")).mapInArrow(by_document, "key long, places array<int>")


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``length`` from one of ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, n), -1)
    return np.cumsum(edges[:n]) > 0


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that lose words: ``key``, ``n_removed`` and ``kept``, the other words joined by blanks.

    A word goes if it lies in a run of ``WINDOW`` words that also occurs in a document
    with a smaller ``key``.  Runs are judged on the texts as given.  Null, empty and
    shorter texts lose nothing.  ``key`` must be a non-negative integer; rows with the
    same key count as one document's.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = WINDOW // 2

    def blocks(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        runs = [run_hashes(word_hashes(t.split()), block, BLOCK_BASE) for t in as_bytes(batch["text"])]
        return deal_runs(batch["key"], runs, [np.arange(len(r)) for r in runs], buckets, settle_blocks, BLOCK_KEY)

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        runs, places = [], []
        for t, hits in zip(as_bytes(batch["text"]), batch["places"]):
            found = run_hashes(word_hashes(t.split()), WINDOW, WINDOW_BASE)
            # The windows that hold a block that was hit.
            at = np.asarray(hits.values) - (WINDOW - block)
            near = np.flatnonzero(covered(np.maximum(at, 0), WINDOW - block + 1, len(found) + WINDOW)[:len(found)])
            runs.append(found[near])
            places.append(near)
        return deal_runs(batch["key"], runs, places, buckets, settle_windows)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        removed, kept = [], []
        for t, starts in zip(as_bytes(batch["text"]), batch["places"]):
            words = t.split()
            gone = covered(np.asarray(starts.values), WINDOW, len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode())
        return pa.RecordBatch.from_arrays([batch["key"], pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                          ["key", "n_removed", "kept"])

    hit = stored(rows.join(stored(matches(map_batches(rows, blocks, DEALT), in_two_documents, buckets)), "key"))
    repeats = matches(map_batches(hit, windows, DEALT), in_earlier_document, buckets)
    found = hit.drop("places").join(stored(repeats), "key")
    return map_batches(found, cut, "key long, n_removed long, kept string").withColumnRenamed("key", key)


def whole_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document ``key``, ``n_words`` and ``sha256`` of its words joined by blanks."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [t.split() for t in as_bytes(batch["text"])]
        return pa.RecordBatch.from_arrays(
            [batch["key"], pa.array(map(len, words), pa.int64()),
             pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words], pa.string())], ["key", "n_words", "sha256"])

    return map_batches(rows, step, "key long, n_words long, sha256 string").withColumnRenamed("key", key)
