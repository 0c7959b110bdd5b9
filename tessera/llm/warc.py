"""Web pages to WARC archives and back.

Pages are dealt to shards by ranges of their id and sorted, so that the same
table always gives the same files.  A page that repeats an earlier payload
becomes a revisit record without one.  Files are written under temporary names
and renamed when whole; the manifest, which Spark commits, lists those that count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.files import stored
from tessera.llm.texts import STEP_ROWS
from tessera.llm.warc_format import ArchiveWriter, read_archive, record

#: Payloads from this many bytes on are stored once.
REVISIT_BYTES = 100
#: Compressed bytes after which a shard goes on in a new file.
FILE_BYTES = 256 << 20
#: Ids looked at per shard to choose the shards' ranges.
SAMPLED_PER_SHARD = 64
MANIFEST = "path string, n_records long, n_bytes long"
RECORD = "key long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def revisits(pages: DataFrame) -> DataFrame:
    """``key``, ``digest`` and ``refers_to`` of pages whose payload an earlier page has too."""
    sums = pages.select("key", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
                        F.octet_length(F.coalesce("html", F.lit(""))).alias("n"))
    sums = sums.where(F.col("n") >= REVISIT_BYTES)
    # Stored, so that the join below may split a digest that very many pages share.
    firsts = stored(sums.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("digest", "refers_to"))
    return sums.join(firsts, "digest").where("key > refers_to").select("key", "digest", "refers_to")


def shard_bounds(keys: DataFrame, shards: int) -> list[int]:
    """Upper ends of ``shards`` ranges that hold about as many of the ``key`` values each.

    They follow from ids chosen by their hash, so the same ids give the same ranges.
    At most a few times ``SAMPLED_PER_SHARD * shards`` ids reach the driver.
    """
    ids = keys.select("key").distinct()
    every = max(1, ids.count() // (SAMPLED_PER_SHARD * shards))
    chosen = sorted(r[0] for r in ids.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).collect())
    return sorted({chosen[len(chosen) * i // shards] for i in range(1, shards)}) if chosen else []


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder`` (a URI that all executors
    reach) and return the manifest.

    ``key`` must be a non-null integer.  Null pages are empty ones, null addresses
    are empty.  Rows with one key are separate records; of such rows with one
    payload, the first is the response.  An empty table gives an empty manifest.
    """
    pages = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    spark = pages.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = shard_bounds(pages, shards)
    # What a page refers to travels as a row of its own just before the page.
    notes = revisits(pages).select("key", F.lit(0).alias("kind"), "digest", "refers_to",
                                   F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    rows = notes.unionByName(pages.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    ends = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    shard = F.size(F.filter(ends, lambda b: b <= F.col("key"))) if bounds else F.lit(0)
    dealt = (rows.withColumn("shard", shard).repartitionById(shards, F.col("shard"))
             .sortWithinPartitions("shard", "key", "kind", "url", "html"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, made, now, refers, seen = None, [], None, {}, {}
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                for r in batch.slice(at, STEP_ROWS).to_pylist():
                    if r["key"] != now:
                        now, refers, seen = r["key"], {}, {}
                    if r["kind"] == 0:
                        refers[r["digest"]] = r["refers_to"]
                        continue
                    if out is not None and (out.shard != r["shard"] or out.n_bytes >= file_bytes):
                        made.append(out.close())
                        out = ArchiveWriter(folder, r["shard"], out.nth + 1 if out.shard == r["shard"] else 0)
                    out = out or ArchiveWriter(folder, r["shard"], 0)
                    payload = (r["html"] or "").encode()
                    digest = hashlib.sha256(payload).hexdigest()
                    nth = seen[digest] = seen.get(digest, -1) + 1
                    first = now if nth and len(payload) >= REVISIT_BYTES else None
                    out.add(record(now, r["url"] or "", payload, refers.get(digest, first), nth, date))
        if out is not None:
            made.append(out.close())
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["path", "n_records", "n_bytes"])

    dealt.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, key: str = "page_id", payloads: bool = True) -> DataFrame:
    """The records of the manifest's files: ``key``, ``url``, ``record_type``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload), ``refers_to`` (the
    response's key for revisits) and ``payload`` (null for revisits, or if not asked for).

    A payload that does not match its digest ends the job.
    """
    n = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [c.split(" ")[0] for c in RECORD.split(", ")]
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())

    def rows_of(uri: str) -> Iterator[tuple]:
        for fields, block in read_archive(uri):
            head, _, payload = block.partition(b"\r\n\r\n")
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            whole = fields["WARC-Type"] == "response"
            if whole and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"{uri}: the payload of {fields['WARC-Record-ID']} is damaged")
            refers = fields.get("X-Refers-To-Page-ID")
            yield (int(fields["X-Page-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                   int(head.rpartition(b":")[2]), digest, refers and int(refers), payload if whole and payloads else None)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                rows: list[tuple] = []
                for row in rows_of(uri):
                    rows.append(row)
                    if len(rows) == STEP_ROWS:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return manifest.select("path").repartition(n).mapInArrow(read, RECORD).withColumnRenamed("key", key)
