"""Byte-level BPE encoding and decoding of whole document texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import encoder
from tessera.llm.texts import as_text, map_batches


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of ``docs`` its ``key`` and ``token_ids``: the whole text's ids as
    little-endian unsigned 32-bit integers.  Null and empty texts have no ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = encoder(spec).encode(as_text(batch["text"]))
        return pa.RecordBatch.from_arrays([batch["key"], pa.array(ids, pa.binary())], ["key", "token_ids"])

    kind = rows.schema["key"].dataType.simpleString()
    return map_batches(rows, step, f"key {kind}, token_ids binary").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, tokenizer_file: str, key: str = "doc_id") -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the text their ids stand for."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    rows = encoded.select(F.col(key).alias("key"), "token_ids")

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [x or b"" for x in batch["token_ids"].to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch["key"], pa.array(ids, pa.binary()), pa.array(encoder(spec).decode(ids), pa.string())],
            ["key", "token_ids", "decoded"])

    kind = rows.schema["key"].dataType.simpleString()
    return (map_batches(rows, step, f"key {kind}, token_ids binary, decoded string")
            .withColumnRenamed("key", key))
