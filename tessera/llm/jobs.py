"""Jobs over the corpus tables, one function of (spark, folder) each.

``folder`` holds ``documents.parquet``, ``pages.parquet`` and so on.  The jobs run
the package's operators over whole tables and report ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import decode_ids, encode_texts
from tessera.llm.decontamination import find_test_items
from tessera.llm.divergence import source_divergence
from tessera.llm.files import new_folder
from tessera.llm.licenses import scan_licenses
from tessera.llm.line_dedup import remove_repeated_lines
from tessera.llm.quality import quality_rules
from tessera.llm.repeats import remove_repeats, whole_texts
from tessera.llm.search import best_documents
from tessera.llm.shards import record_size, write_shards
from tessera.llm.simhash import near_duplicates
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.warc import read_archives, write_archives


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC and report the records as read back from the archives."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    records = read_archives(write_archives(pages, new_folder(spark, "pages")), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Counts and digests of the ids and decoded texts that ``decode_ids`` returns, and the columns ``more``."""
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), *more)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary, decode it again, and report digests."""
    file = tokenizer_file("byte_bpe_50k.json")
    return token_digests(decode_ids(encode_texts(documents(spark, folder), file), file))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files and report each document as read back from them."""
    manifest = write_token_files(documents(spark, folder), new_folder(spark, "token-ids"),
                                 tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find every document that holds an item of the benchmark, give or take some edits."""
    return find_test_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints are at most four bits apart."""
    return near_duplicates(documents(spark, folder))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document with the licences that it names or quotes."""
    return scan_licenses(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count words, symbols and repeats of every document and say whether to keep it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_rules(documents(spark, folder), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of fifty words or more that an earlier document has, and report what is left."""
    docs = documents(spark, folder)
    return whole_texts(docs).join(remove_repeats(docs), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce(F.sha2("kept", 256), "sha256").alias("kept_sha256"))


def corpus_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that the corpus already has, and how many went."""
    return remove_repeated_lines(documents(spark, folder)).select("doc_id", "n_removed", "text")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return best_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words mark them."""
    return source_divergence(documents(spark, folder))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as eight shards of equal size and report each document as read back from them."""
    written = write_shards(documents(spark, folder), new_folder(spark, "shards"), 8)
    return written.select("doc_id", record_size("text").alias("size"),
                          F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
