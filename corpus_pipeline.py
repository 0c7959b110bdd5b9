"""The corpus pipeline: from raw documents to token ids.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result to the cluster's shared folder before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import decode_ids, encode_texts
from tessera.llm.decontamination import decontaminate
from tessera.llm.files import stored
from tessera.llm.jobs import documents, token_digests, tokenizer_file
from tessera.llm.line_dedup import remove_repeated_lines
from tessera.llm.quality import quality_rules
from tessera.llm.simhash import keep_one_of_each


def keeping_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` makes of the ids and texts of ``docs``, with the other columns as they were.

    They have other names meanwhile, as operators add columns and could replace theirs.
    """
    names = {name: f"_document_{i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    done = operator(docs.withColumnsRenamed(names)).select("doc_id", "text", *names.values())
    return done.withColumnsRenamed({new: name for name, new in names.items()}).select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keeping_columns(docs, lambda rows: quality_rules(rows, labels).where("kept"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document or line has."""
    return (keeping_columns(docs, remove_repeated_lines)
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with similar fingerprints."""
    return keeping_columns(docs, keep_one_of_each)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return keeping_columns(docs, lambda rows: decontaminate(rows, benchmark))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, with digests of the ids and of the texts decoded from them."""
    file = tokenizer_file("byte_bpe_50k.json")
    return token_digests(decode_ids(encode_texts(docs, file), file), "token_ids")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_test_items),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
