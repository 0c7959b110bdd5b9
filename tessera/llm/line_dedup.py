"""Lines that repeat across the corpus, word for word or nearly so.

Similar lines share most of their character shingles.  MinHash signatures bring
such lines into common buckets, an exact Jaccard similarity confirms them, and
union-find joins them into groups, of which one line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.files import stored
from tessera.llm.texts import as_text, map_batches, worker_memory

#: Characters per shingle; shorter lines can equal others, but not resemble them.
SHINGLE = 8
SIMILAR = 0.8
#: Minima per signature; a bucket key combines ``ROWS`` of them, and a line has ``BANDS`` keys.
BINS, ROWS, BANDS = 64, 5, 12
#: Which minima each key combines.
CHOSEN = [[(7 * band + 13 * row + 5 * band * row) % BINS for row in range(ROWS)] for band in range(BANDS)]
#: Bits of the filter for the lines whose text is looked up: 2 MB, whatever the corpus.
FILTER_BITS = 1 << 24
#: Lines whose shingles a worker remembers; a line is compared with all others of its buckets.
KNOWN_LINES = 2000
#: Lines of a bucket that all its other lines are compared with before the rest is compared pair by pair.
DRAWN = 8
#: 64-bit words of a line's sketch.  With more of them, Java no longer compiles the comparison of two sketches.
SKETCH = 16
#: Characters whose hashes are worked on at a time, so that they fit a processor's cache.
STEP_CHARS = 1 << 16
#: A character that ``str.strip`` leaves.
VISIBLE = r"[^\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
BASE, MIX = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def line_id(line: str) -> int:
    """A 64-bit hash as a signed integer, the one that Spark's ``xxhash64`` gives."""
    value = xxhash.xxh64_intdigest(line.encode(), 42)
    return value - (1 << 64) if value >> 63 else value


def runs(lines: list[str]) -> Iterator[list[str]]:
    """``lines`` in pieces of at most ``STEP_CHARS`` characters; a longer line is a piece of its own."""
    start = size = 0
    for at, line in enumerate(lines):
        if size and size + len(line) > STEP_CHARS:
            yield lines[start:at]
            start, size = at, 0
        size += len(line)
    if start < len(lines):
        yield lines[start:]


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every shingle, and the place in ``lines`` of its line."""
    text = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.array([len(line) for line in lines])
    with np.errstate(over="ignore"):
        power, sums, size = np.uint64(BASE), text, 1
        while size < SHINGLE:
            sums = sums[:-size] + sums[size:] * power
            power, size = power * power, 2 * size
        h = (sums ^ sums >> np.uint64(32)) * np.uint64(MIX)
        h ^= h >> np.uint64(29)
        h *= np.uint64(BASE)
        line = np.repeat(np.arange(len(lines)), lengths)
        # Shingles that run into the next line do not count.
        whole = line[:len(h)] == line[SHINGLE - 1:]
        return h[whole], line[:len(h)][whole]


def signatures(lines: list[str]) -> np.ndarray:
    """Bucket keys (``BANDS`` per line) of lines with at least one shingle.

    One hash per shingle serves all minima: its top bits choose the bin, its value
    competes there.  An empty bin takes the next filled one's minimum.
    """
    h, line = shingle_hashes(lines)
    with np.errstate(over="ignore"):
        least = np.full(len(lines) * BINS, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, line * BINS + (h >> np.uint64(58)).astype(np.int64), h << np.uint64(6))
        least = least.reshape(-1, BINS)
        for step in (1, 2, 4, 8, 16, 32):
            least = np.where(least == np.iinfo(np.uint64).max, np.roll(least, -step, axis=1), least)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
        for row in range(ROWS):
            keys = (keys ^ least[:, [c[row] for c in CHOSEN]]) * np.uint64(MIX)
            keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def sketches(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per line its number of distinct shingles, and ``SKETCH`` words in which each of them has turned over one bit."""
    h, line = shingle_hashes(lines)
    order = np.lexsort((h, line))
    h, line = h[order], line[order]
    new = np.r_[True, (h[1:] != h[:-1]) | (line[1:] != line[:-1])][:len(h)]
    h, line = h[new], line[new]
    size = 64 * SKETCH
    turned = np.bincount(line * size + ((h >> np.uint64(20)) % np.uint64(size)).astype(np.int64), minlength=len(lines) * size)
    bits = (turned & 1).astype(bool).reshape(-1, size)
    return np.bincount(line, minlength=len(lines)), np.packbits(bits, axis=1).view(np.int64)


def may_be_similar(n_a: Column, a: Column, n_b: Column, b: Column) -> Column:
    """False only for lines that are less than ``SIMILAR``, by their ``sketches``.

    Two sketches differ in no more bits than the lines do in shingles, and similar
    lines differ in few shingles for their number.
    """
    differ = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH)), F.lit(0))
    return F.greatest(differ, F.abs(n_a - n_b)) * (1 + SIMILAR) <= (n_a + n_b) * (1 - SIMILAR) + 1e-6


def shingles(line: str) -> set[str]:
    return {line[i:i + SHINGLE] for i in range(len(line) - SHINGLE + 1)}


def similarity(x: set[str], y: set[str]) -> float:
    """Jaccard similarity of two lines' shingles."""
    shared = len(x & y)
    return shared / max(1, len(x) + len(y) - shared)


def _distinct_lines(batch: pa.RecordBatch) -> list[str]:
    return list({line for text in as_text(batch["text"]) for line in text.split("\n") if len(line) >= SHINGLE})


def similar_lines(texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` (line ids) of all lines in ``texts`` with a similar, different line."""

    def bands(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        lines = _distinct_lines(batch)
        return pa.RecordBatch.from_arrays(
            [pa.array([line_id(x) for x in lines], pa.int64()),
             pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate([signatures(x).ravel() for x in runs(lines)])), BANDS)
             .cast(pa.list_(pa.int64()))],
            ["line", "bands"]) if lines else None

    rows = map_batches(texts, bands, "line long, bands array<long>").select("line", F.explode("bands").alias("band"))
    bucket = Window.partitionBy("band")
    members = stored(rows.withColumn("head", F.min("line").over(bucket)).withColumn("last", F.max("line").over(bucket))
                     .where("head != last").select("band", "line", "head").distinct())
    known = stored(line_sketches(_texts_of(texts, members.select("line").distinct())))
    links = _confirmed(members.where("line != head").select(F.col("line").alias("a"), F.col("head").alias("b")), known)
    found = connected_components(links)
    # What is similar to none of these may still be similar to another line of its bucket.  A few
    # lines of each bucket, chosen by hashes, first take in most lines of large groups.
    rest = _open(members, found, known)
    drawn = rest.groupBy("band").agg(*[F.min(F.struct(F.xxhash64("line", F.lit(i)).alias("h"), "line", "of", "n", "sketch")).alias(f"d{i}")
                                       for i in range(DRAWN)])
    drawn = drawn.select("band", F.explode(F.array(*[f"d{i}" for i in range(DRAWN)])).alias("d")).select("band", "d.*").distinct()
    more = _confirmed(_candidates(rest, drawn, F.col("line_a") != F.col("line_b")), known)
    found = connected_components(links.unionByName(more))
    # The few lines that are left in different components are compared with each other.
    rest = _open(members, found, known)
    pairs = _candidates(rest, rest, F.col("line_a") > F.col("line_b"))
    heads = members.select(F.col("line").alias("a"), F.col("head").alias("b")).distinct()
    last = _confirmed(pairs.join(heads, ["a", "b"], "left_anti"), known)
    return connected_components(links.unionByName(more).unionByName(last))


def _open(members: DataFrame, found: DataFrame, known: DataFrame) -> DataFrame:
    """``band``, ``line``, its component ``of`` and its sketch, for buckets whose lines are in several components."""
    labelled = stored(members.join(found.withColumnRenamed("node", "line"), "line", "left")
                      .select("band", "line", F.coalesce("component", "line").alias("of")))
    bands = labelled.groupBy("band").agg(F.min("of").alias("x"), F.max("of").alias("y")).where("x != y").select("band")
    return stored(labelled.join(bands, "band").join(known.select("line", "n", "sketch"), "line"))


def _candidates(rows: DataFrame, others: DataFrame, chosen: Column) -> DataFrame:
    """Pairs (``a``, ``b``) of lines in one bucket but different components whose sketches allow them to be similar."""
    sides = [df.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("line", "of", "n", "sketch")])
             for df, side in ((rows, "a"), (others, "b"))]
    return (sides[0].join(sides[1], "band").where("of_a != of_b").where(chosen)
            .where(may_be_similar(F.col("n_a"), F.col("sketch_a"), F.col("n_b"), F.col("sketch_b")))
            .select(F.greatest("line_a", "line_b").alias("a"), F.least("line_a", "line_b").alias("b")))


def _texts_of(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``line`` and ``text`` of the given line ids.  A filter of fixed size keeps most other lines from the join."""
    place = F.pmod("line", F.lit(FILTER_BITS))
    words = (lines.groupBy(F.shiftright(place, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(line, {FILTER_BITS}) & 63 as int))")).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in words:
        bits[word] = value

    def step(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found = _distinct_lines(batch)
        ids = np.array([line_id(x) for x in found], np.int64)
        at = ids % FILTER_BITS
        keep = np.flatnonzero(bits[at >> 6] >> (at & 63) & 1) if found else []
        return pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array([found[i] for i in keep], pa.string())],
                                          ["line", "text"]) if len(keep) else None

    some = map_batches(texts, step, "line long, text string")
    return some.join(lines, "line", "left_semi").groupBy("line").agg(F.min("text").alias("text"))


def line_sketches(known: DataFrame) -> DataFrame:
    """The ``known`` lines (``line`` and ``text``) with ``n`` and ``sketch`` (see ``sketches``)."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, words = (np.concatenate(x) for x in zip(*map(sketches, runs(as_text(batch["text"])))))
        packed = pa.FixedSizeListArray.from_arrays(pa.array(words.ravel()), SKETCH).cast(pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([batch["line"], batch["text"], pa.array(n, pa.int64()), packed],
                                          ["line", "text", "n", "sketch"])

    return map_batches(known, step, "line long, text string, n long, sketch array<long>")


def _confirmed(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose lines are at least ``SIMILAR``."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, known = batch.to_pydict(), worker_memory("line shingles", dict)
        good = []
        for x, y in zip(rows["x"], rows["y"]):
            if len(known) > KNOWN_LINES:
                known.clear()
            a, b = (known[t] if t in known else known.setdefault(t, shingles(t)) for t in (x, y))
            good.append(similarity(a, b) >= SIMILAR)
        return batch.select(["a", "b"]).filter(pa.array(good))

    a, b = (known.select(F.col("line").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in ("text", "n", "sketch")]) for c in "ab")
    both = (pairs.distinct().join(a, "a").join(b, "b")
            .where(may_be_similar(F.col("n_a"), F.col("sketch_a"), F.col("n_b"), F.col("sketch_b")))
            .select("a", "b", F.col("text_a").alias("x"), F.col("text_b").alias("y")))
    return stored(map_batches(both, step, "a long, b long"))


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without lines that equal or resemble an earlier line.

    Of each group of lines the first stays: that of the smallest ``key``, and there
    the topmost.  Lines under ``SHINGLE`` characters go only if they equal an earlier
    one, and stay if they are blank.  A document keeps its row even if no line is left; null and empty texts stay as they are.  ``key`` must be
    a non-null integer; rows with the same key lose the same lines.  The other
    columns are unchanged.  Adds ``n_removed``, the number of lines removed.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    places = stored(rows.select("key", F.posexplode(F.split("text", "\n")).alias("n", "text"))
                    .where((F.length("text") >= SHINGLE) | F.col("text").rlike(VISIBLE))
                    .select(F.xxhash64("text").alias("line"), "key", "n"))
    firsts = places.groupBy("line").agg(F.min(F.struct("key", "n")).alias("first"), F.count(F.lit(1)).alias("times"))
    groups = stored(firsts.join(similar_lines(rows.select("text")).withColumnRenamed("node", "line"), "line", "left")
                    .where("times > 1 OR component IS NOT NULL")
                    .select("line", "first", F.coalesce("component", "line").alias("component")))
    kept = stored(groups.groupBy("component").agg(F.min("first").alias("kept")))
    of_line = stored(groups.join(kept, "component").select("line", "kept"))
    gone = stored(places.join(of_line, "line").where(F.struct("key", "n") != F.col("kept")).select("key", "n"))
    per_doc = gone.groupBy("key").agg(F.collect_set("n").alias("_gone")).withColumnRenamed("key", "_key")
    left = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda line, n: ~F.array_contains("_gone", n)), "\n")
    return (docs.join(per_doc, F.col(key) == F.col("_key"), "left")
            .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left))
            .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0))).drop("_gone", "_key"))
