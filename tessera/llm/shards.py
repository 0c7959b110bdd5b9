"""Corpora as shard files of nearly equal size, in key order.

A sample of the keys, in which large records are likelier, gives the boundaries of
many ranges that should be about equally large.  Ranges that turn out too large are
sampled and divided again.  The ranges where one shard ends and the next begins are
cut at the exact record, so every range belongs to one shard.  Each is then sorted,
numbered and written by one task.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tessera.llm.files import new_folder, stored

#: Bytes of a range, and the most ranges: as many as there may be, their boundaries stay a few MB.
RANGE_BYTES = 32 << 20
MOST_RANGES = 100_000
#: Sampled keys per range.
SAMPLES = 32
#: A range is divided again if it is this many times larger than it should be.
OVERFULL = 2.0

PLACE = "decimal(30,0)"


def record_size(text: str) -> Column:
    """Bytes of the text in UTF-8 (none for null) and one more, as for a line end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def place(text: str, key: str) -> Column:
    """Where a record comes in the order: by key, and records with the same key by a checksum of their text."""
    return (F.col(key).cast(PLACE) * F.lit(1 << 32) + F.crc32(F.coalesce(text, F.lit("")))).cast(PLACE)


def range_of(at: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``at``, by binary search."""
    if not bounds:
        return F.lit(0)
    # Text that is split once, when the query is planned, is a far smaller plan than a literal per bound.
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast(f"array<{PLACE}>")
    step, found = 1 << len(bounds).bit_length(), F.lit(0)
    steps = F.array(*[F.lit(step >> i) for i in range(1, len(bounds).bit_length() + 1)])
    return F.aggregate(steps, found, lambda low, more: F.when(
        (low + more <= len(bounds)) & (F.get(known, F.least(low + more, F.lit(len(bounds))) - 1) <= at), low + more).otherwise(low))


def sampled_bounds(records: DataFrame, range_bytes: float) -> set[int]:
    """Places that divide each ``part`` of ``records`` (``place``, ``size``, ``part``) into ranges of about ``range_bytes``."""
    chance = F.col("size") * (SAMPLES / range_bytes)
    # A hash of the place decides, so a task that is repeated draws the same sample.
    draw = F.pmod(F.xxhash64("place"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = records.select("part", "place", F.floor(chance + draw).alias("times")).where("times > 0")
    # Every SAMPLES-th drawn key is a boundary; large records are drawn more than once.
    upto = F.sum("times").over(Window.partitionBy("part").orderBy("place"))
    ends = (sample.withColumn("upto", upto)
            .where(F.floor(F.col("upto") / SAMPLES) > F.floor((F.col("upto") - F.col("times")) / SAMPLES)))
    return {int(r.place) for r in ends.select("place").distinct().collect()}


def in_ranges(records: DataFrame, bounds: list[int]) -> DataFrame:
    return records.withColumn("part", range_of(F.col("place"), bounds))


def sizes_of(records: DataFrame, bounds: list[int]) -> list[Row]:
    """Per range with a record its number, ``part``, its bytes and records, and whether all have one place."""
    return sorted(in_ranges(records, bounds).groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"), (F.min("place") == F.max("place")).alias("single")).collect())


def shard_ranges(records: DataFrame, shards: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Sorted boundaries of ranges, and for each range its shard and how many of the shard's records come before it.

    ``records`` has ``place`` and ``size``.
    """
    total = records.select(F.sum("size")).first()[0] or 1
    wanted = share = max(RANGE_BYTES, total / MOST_RANGES)
    bounds = sorted(sampled_bounds(records.withColumn("part", F.lit(0)), wanted))
    while True:
        sizes = sizes_of(records, bounds)
        overfull = [r.part for r in sizes if r.bytes > OVERFULL * wanted and not r.single]
        if not overfull:
            break
        share /= 2  # a denser sample each time, of every record in the end
        bounds = sorted({*bounds, *sampled_bounds(in_ranges(records, bounds).where(F.col("part").isin(overfull)), share)})

    # A record belongs to the shard that holds its middle byte.  Only ranges that reach into
    # another shard are looked at record by record; there, each shard's first place is a boundary.
    before, start = [], 0
    for r in sizes:
        if start * shards // total != (start + r.bytes) * shards // total:
            before.append((r.part, start))
        start += r.bytes
    if before:
        starts = F.create_map(*[F.lit(x) for pair in before for x in pair])
        upto = F.sum("size").over(Window.partitionBy("part").orderBy("place"))
        cuts = (in_ranges(records, bounds).where(F.col("part").isin([part for part, _ in before]))
                .groupBy("part", "place").agg(F.sum("size").alias("size"))
                .withColumn("middle", starts[F.col("part")] + upto - F.col("size") / 2)
                .groupBy("part", F.floor(F.col("middle") * shards / total)).agg(F.min("place").alias("place")).collect())
        bounds = sorted({*bounds, *[int(r.place) for r in cuts]})
        sizes = sizes_of(records, bounds)

    layout, start, earlier = [(0, 0)] * (len(bounds) + 1), 0, [0] * shards
    for r in sizes:
        shard = min(shards - 1, int((start + r.bytes / 2) * shards / total))
        layout[r.part] = shard, earlier[shard]
        earlier[shard] += r.records
        start += r.bytes
    return bounds, layout


def write_shards(docs: DataFrame, folder: str, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write ``docs`` below ``folder`` as ``shards`` folders of Parquet files and return what was written.

    Records go in ascending ``key`` order, null first, and repeated keys by a checksum
    of the text; a shard's share of all text bytes differs from the others' by about
    one record, or by the records that share a key and text.  Adds ``shard`` and
    ``slot``, the record's number within its shard, from 0 without gaps; columns of
    ``docs`` with these names are replaced.  A shard may be empty, and an empty table
    gives an empty result.  ``key`` must be an integer.
    """
    at = F.coalesce(place(text, key), F.lit(str(-(10**29))).cast(PLACE))
    records = stored(docs.select(at.alias("place"), record_size(text).alias("size")))
    bounds, layout = shard_ranges(records, shards)
    numbers = F.split(F.lit(",".join(f"{shard},{first}" for shard, first in layout)), ",").cast("array<long>")
    in_order = Window.partitionBy("shard", "_range").orderBy("_place")
    placed = (docs.withColumn("_place", at).withColumn("_range", range_of(F.col("_place"), bounds))
              .withColumn("shard", F.get(numbers, 2 * F.col("_range")).cast("int"))
              .withColumn("slot", F.get(numbers, 2 * F.col("_range") + 1) + F.row_number().over(in_order) - 1)
              .drop("_place", "_range"))
    placed.write.partitionBy("shard").parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(placed.schema).parquet(f"{folder}/shards")
