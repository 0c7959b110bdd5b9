"""Documents to binary token files and back.

Files are written in ascending document id order, one or more per task, under
temporary names that are renamed when whole; the manifest, which Spark commits,
lists the files that count.  ``token_format`` describes their blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyspark
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import STEP_ROWS, as_text
from tessera.llm.token_format import TokenFileWriter, read_token_file, tokenizer

#: Ids after which a task begins a new file.
FILE_IDS = 1 << 25
MANIFEST = "part int, file int, path string, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``, below
    ``folder`` (a URI that all executors reach) and return the manifest.

    Documents go in ascending ``key`` order; repeated keys go by text.  Null and
    empty texts hold ``end_id`` alone.  ``key`` must be a non-null integer.  An
    empty table gives an empty manifest and no file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .repartitionByRange(n, "key").sortWithinPartitions("key", "text"))
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n_files, out = pyspark.TaskContext.get().partitionId(), 0, None
        attempt = uuid.uuid4().hex[:12]
        made: list[tuple] = []

        def finish() -> None:
            out.close()
            made.append((part, n_files, path, len(out.docs), out.n_ids))

        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                few = batch.slice(at, STEP_ROWS)
                for doc_id, ids in zip(few["key"].to_pylist(), tokenizer(spec).encode(as_text(few["text"]))):
                    if out is None:
                        path = f"{folder}/ids-{part:05d}-{n_files:04d}-{attempt}.pfor"
                        out = TokenFileWriter(path)
                    out.add(doc_id, ids + end)
                    if out.n_ids >= FILE_IDS:
                        finish()
                        out, n_files = None, n_files + 1
        if out is not None:
            finish()
        if made:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*made), (pa.int32(), pa.int32(), pa.string(),
                                                             pa.int64(), pa.int64()))],
                ["part", "file", "path", "n_docs", "n_ids"])

    manifest = f"{folder}/manifest"
    rows.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return docs.sparkSession.read.schema(MANIFEST).parquet(manifest)


def read_token_files(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of the manifest's files its ``key``, ``start`` (the ids of all
    documents before it) and ``token_ids`` (little-endian unsigned 32-bit integers)."""
    # One row per file; the window runs over the manifest alone.
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    n = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rows_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          ["key", "start", "token_ids"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows: list[tuple] = []
                for doc_id, ids in read_token_file(path):
                    rows.append((doc_id, start, ids.tobytes()))
                    start += len(ids)
                    if len(rows) == STEP_ROWS:
                        yield rows_batch(rows)
                        rows = []
                if rows:
                    yield rows_batch(rows)

    return (files.repartition(n).mapInArrow(read, "key long, start long, token_ids binary")
            .withColumnRenamed("key", key))
