"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``d`` bits are found by their segments.  With
d + 1 segments in a ring, one of them begins a chain that keeps within its share
of the differences at every length: the first segment is equal, the first two
differ in at most one bit, the first three in at most two, and so on.  The first
two make a join key; the longer chains sort out candidates before the full count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.files import stored
from tessera.llm.texts import LOWER_ASCII, as_bytes, map_batches

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42


def fingerprints(texts: list[bytes], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text; 0 for a text without words.

    A bit is set if more than half of the shingles' hashes have it.
    """
    digest, hashes, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.translate(LOWER_ASCII).split()
        if len(words) < shingle:
            found = [digest(b" ".join(words), SEED)] if words else []
        else:
            found = [digest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(shingle)))]
        hashes += found
        counts.append(len(found))
    n = np.array(counts, np.int64)
    out = np.zeros(len(texts), np.uint64)
    full = n > 0
    if not full.any():
        return out
    h = np.array(hashes, np.uint64)
    starts = (np.cumsum(n) - n)[full]
    # Two bits are counted at a time, in the halves of 64-bit sums.
    for bit in range(32):
        sums = np.add.reduceat(h >> np.uint64(bit) & np.uint64(0x100000001), starts)
        for half in (0, 32):
            share = (sums >> np.uint64(half)) & np.uint64(0xFFFFFFFF)
            out[full] |= (2 * share > n[full].astype(np.uint64)).astype(np.uint64) << np.uint64(bit + half)
    return out


def document_fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fp``, the fingerprint's bits as a long.  Null texts count as empty."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch["key"], pa.array(fingerprints(as_bytes(batch["text"]), shingle).view(np.int64))], ["key", "fp"])

    return map_batches(rows, step, "key long, fp long").withColumnRenamed("key", key)


def _segments(bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``bits`` + 1 segments of a fingerprint."""
    ends = [64 * i // (bits + 1) for i in range(bits + 2)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _segment(fp: Column, at: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(fp, at[0]).bitwiseAND(F.lit((1 << at[1]) - 1))


def _keys(fp: Column, bits: int, flips: bool) -> Column:
    """Per segment a key of its value and the next one's; with ``flips``, also all keys one bit of the next away."""
    parts, keys = _segments(bits), []
    for i, at in enumerate(parts):
        after = parts[(i + 1) % len(parts)]
        key = (F.lit(i << 56).bitwiseOR(F.shiftleft(_segment(fp, at), after[1])).bitwiseOR(_segment(fp, after)))
        keys += [key] + [key.bitwiseXOR(F.lit(1 << k)) for k in range(after[1]) if flips]
    return F.array(*keys)


def _within(a: Column, b: Column, key: Column, bits: int) -> Column:
    """Whether the chain that ``key`` starts keeps within its shares, and so all of the fingerprint within ``bits``."""
    parts = _segments(bits)
    differ = a.bitwiseXOR(b)
    start = F.shiftright(key, 56)
    good = F.lit(False)
    for i in range(len(parts)):
        chain, keeps = 0, F.lit(True)
        for length in range(1, len(parts)):
            low, width = parts[(i + length - 1) % len(parts)]
            chain |= ((1 << width) - 1) << low
            signed = chain - (1 << 64) if chain >> 63 else chain
            keeps = keeps & (F.bit_count(differ.bitwiseAND(F.lit(signed))) <= length * bits // (bits + 1))
        good = good | ((start == i) & keeps)
    return good & (F.bit_count(differ) <= bits)


def probed(prints: DataFrame, heads: DataFrame, bits: int) -> DataFrame:
    """Each fingerprint ``a`` with the rows of ``heads`` whose ``key`` it comes within reach of.

    A fingerprint has some seventy keys, which Spark's estimate of the table's size
    leaves out.  Without the hint it would broadcast them all through the driver.
    """
    probe = prints.select(F.col("fp").alias("a"), F.explode(_keys(F.col("fp"), bits, True)).alias("key"))
    return probe.hint("merge").join(heads, "key")


def fingerprint_links(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Component (``node``, ``component``) of each of the distinct ``fp`` that has another within ``bits`` bits.

    Very many similar fingerprints can share a key.  Each is first compared with
    one of them only; the components so found leave few pairs to look at, as a pair
    within one component adds nothing.
    """
    index = stored(prints.select("fp", F.explode(_keys(F.col("fp"), bits, False)).alias("key")))
    heads = stored(index.groupBy("key").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")))
    near = _within(F.col("a"), F.col("b"), F.col("key"), bits)
    hits = stored(probed(prints, heads, bits).withColumn("near", near)
                  .where((F.col("a") != F.col("b")) & (F.col("near") | (F.col("n") > 1))))
    links = stored(hits.where("near").select("a", "b").distinct())
    found = connected_components(links)
    # The rest: keys that several fingerprints have, where they are not in one component yet.
    shared = index.join(heads.where("n > 1").select("key"), "key")
    labelled = stored(shared.join(found.withColumnRenamed("node", "fp"), "fp", "left")
                      .select("key", F.col("fp").alias("b"), F.coalesce("component", "fp").alias("of_b")))
    probing = stored(hits.where("n > 1").select("a", "key").join(found.withColumnRenamed("node", "a"), "a", "left")
                     .select("a", "key", F.coalesce("component", "a").alias("of_a")))
    more = (probing.join(labelled, "key").where((F.col("of_a") != F.col("of_b")) & near)
            .select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct())
    return connected_components(links.unionByName(more))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE_WORDS,
                    bits: int = MOST_BITS) -> DataFrame:
    """Per document ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``key`` reachable over fingerprints that differ in at most ``bits`` bits.

    Documents without words have fingerprint 0 and are linked like any other.
    Repeated documents share a component.  ``key`` must be a non-null integer.
    """
    marked = stored(document_fingerprints(docs, text, key, shingle))
    first = stored(marked.groupBy("fp").agg(F.min(key).alias("first")))
    groups = fingerprint_links(first.select("fp"), bits)
    ids = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    ids = stored(ids)
    least = stored(ids.groupBy("component").agg(F.min("first").alias("component_id")))
    of_print = stored(ids.join(least, "component").select("fp", "component_id"))
    return (marked.join(of_print, "fp")
            .select(key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with the smallest ``key`` of each group of near duplicates."""
    kept = near_duplicates(docs, text, key).where(F.col(key) == F.col("component_id")).select(key)
    return docs.join(kept, key, "left_semi")
