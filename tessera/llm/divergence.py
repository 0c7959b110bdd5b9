"""How far the sources of a language differ in their words.

``CountVectorizer`` chooses each language's vocabulary and turns the documents into
sparse count vectors.  Summed per source they give term distributions, which are
compared pair by pair: only terms that both sources use are matched one by one, all
others add amounts that depend on one side alone.
"""

from __future__ import annotations

import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.files import new_folder, stored
from tessera.llm.texts import as_bytes, map_batches

#: Letters stay, A to Z in lower case; other ASCII characters become blanks.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
#: Text of one language, in bytes, whose terms one ``CountVectorizer`` gets to see.  Its vocabulary lies
#: in the memory of the driver and of every task, so the terms of more text are dealt to several.  As a
#: term counts only if many documents hold it, this bounds the vocabulary.
SLICE_BYTES = 2 << 30
LARGEST = 2**31 - 1
ONE = 1_000_000_000


def _term_lists(docs: DataFrame, languages: dict[bytes, int], slices: list[int]) -> DataFrame:
    """``source`` and ``terms`` of each document, apart by ``language`` and, if it has several, ``slice``."""

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        place, language, part, lists = [], [], [], []
        for i, (lang, text) in enumerate(zip(as_bytes(batch["lang"]), as_bytes(batch["text"]))):
            number, terms = languages.get(lang), text.translate(TERM_BYTES).split()
            if number is None or not terms:
                continue
            found = {0: terms} if slices[number] == 1 else {}
            if not found:
                for t in terms:
                    found.setdefault(zlib.crc32(t) % slices[number], []).append(t)
            place += [i] * len(found)
            language += [number] * len(found)
            part += found
            lists += found.values()
        starts = pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())
        terms = pa.array(list(chain.from_iterable(lists)), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [batch["source"].take(pa.array(place, pa.int64())), pa.ListArray.from_arrays(starts, terms),
             pa.array(language, pa.int32()), pa.array(part, pa.int32())], ["source", "terms", "language", "slice"])

    lists = map_batches(docs, split, "source string, terms array<string>, language int, slice int")
    folder = new_folder(docs.sparkSession, "terms")
    lists.write.partitionBy("language", "slice").parquet(f"{folder}/table")
    return docs.sparkSession.read.schema(lists.schema).parquet(f"{folder}/table")


def term_counts(docs: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """The vocabulary (``lang``, ``term``) of terms in at least ``least_docs`` documents of their
    language, and how often each source uses them (``lang``, ``source``, ``term``, ``n``).

    ``docs`` has the non-null texts ``lang``, ``source`` and ``text``.
    """
    spark = docs.sparkSession
    # A language with fewer documents has no such term.
    sizes = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text").cast("long")).alias("size"))
    known = sizes.where(F.col("n") >= least_docs).orderBy("lang").collect()
    languages = {r.lang.encode(): i for i, r in enumerate(known)}
    slices = [1 + r.size // SLICE_BYTES for r in known]
    lists = _term_lists(docs, languages, slices)
    vocabulary = spark.createDataFrame([], "lang string, term string")
    counts = spark.createDataFrame([], "lang string, source string, term string, n long")
    # A vocabulary must not be empty, so this term, which no text has, is in as many documents as it takes.
    filler = spark.range(least_docs).select(F.array(F.lit("")).alias("terms"))
    for number, part in [(number, part) for number, n in enumerate(slices) for part in range(n)]:
        some = lists.where((F.col("language") == number) & (F.col("slice") == part))
        model = (CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least_docs), vocabSize=LARGEST)
                 .fit(some.select("terms").unionByName(filler)))
        terms = pa.table([pa.array(range(len(model.vocabulary)), pa.int32()), pa.array(model.vocabulary, pa.string())],
                         ["place", "term"])
        named = stored(spark.createDataFrame(terms).where("term != ''").withColumn("lang", F.lit(known[number].lang)))
        vector = F.unwrap_udt("vector")
        sums = (model.transform(some).select("source", F.explode(F.arrays_zip(
                    vector["indices"].alias("place"), vector["values"].alias("n"))).alias("x"))
                .groupBy("source", "x.place").agg(F.sum("x.n").cast("long").alias("n")))
        vocabulary = vocabulary.unionByName(named.select("lang", "term"))
        counts = counts.unionByName(stored(sums.join(named, "place").select("lang", "source", "term", "n")))
    return vocabulary, counts


def share(n: Column, total: Column, size: Column) -> Column:
    """A term's smoothed share of ``total`` occurrences of ``size`` terms, in billionths, at least 1."""
    wide = [c.cast("decimal(20,0)") for c in (n, total, size)]
    return F.lit(1).cast("long") + F.call_function("div", (wide[0] + 2) * F.lit(ONE), wide[1] + wide[2] * 2)


def distance(p: Column, q: Column) -> Column:
    """What a term with the shares ``p`` and ``q`` adds to the distance of two distributions."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, text: str = "text",
                      lang: str = "lang", source: str = "source") -> DataFrame:
    """Per language and source its distance from each other source, and the terms that mark it.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by descending
    ``value``, then ``item``).  In part ``pair``, ``item`` is another source of the
    language and ``value`` their distance, 0 if equal and about 2 billion at most; in part
    ``term``, ``item`` is one of the ``top_terms`` terms that the source uses more than its
    language does.  Only terms in at least ``least_docs`` documents of the language count;
    without any, all distances are 0.  Null texts, languages and sources are read as
    empty ones.  Repeated rows count.  An empty table gives no row.
    """
    named = {"lang": lang, "source": source, "text": text}
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for n, c in named.items()])
    vocabulary, counts = term_counts(rows, least_docs)
    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    groups = stored(rows.select("lang", "source").distinct()
                    .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(sizes, "lang", "left").na.fill(0, ["total", "size"])
                    .withColumn("zero", F.when(F.col("size") > 0, share(F.lit(0), F.col("total"), F.col("size"))).otherwise(1)))
    shares = stored(counts.join(groups, ["lang", "source"])
                    .select("lang", "source", "term", "n", "zero", share(F.col("n"), F.col("total"), F.col("size")).alias("p")))

    # Sources that lack a term have the share ``zero`` of it.  Suppose first that no term is common:
    # then each side's terms meet the other's ``zero``, and equal shares are one row.
    others = groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("other_zero"))
    pairs = groups.select("lang", "source", "zero", "size").join(others, "lang").where("source != item")
    nothing = distance(F.col("zero"), F.col("other_zero"))
    own = (shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n")).join(pairs, ["lang", "source"])
           .groupBy("lang", "source", "item").agg(F.sum(F.col("n") * (distance(F.col("p"), F.col("other_zero")) - nothing)).alias("more")))
    # Then common terms are put right.
    right = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("zero").alias("other_zero"))
    both = (shares.join(right, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item")
            .agg(F.sum(distance(F.col("p"), F.col("q")) - distance(F.col("p"), F.col("other_zero"))
                       - distance(F.col("zero"), F.col("q")) + nothing).alias("more")))
    swapped = [F.col("lang"), F.col("item").alias("source"), F.col("source").alias("item"), F.col("more")]
    parts = own.unionByName(own.select(*swapped)).unionByName(both).unionByName(both.select(*swapped))
    known = parts.groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    by_pair = (pairs.join(known, ["lang", "source", "item"], "left")
               .select("lang", "source", F.lit("pair").alias("part"), "item",
                       (F.col("size") * nothing + F.coalesce("more", F.lit(0))).alias("value")))

    totals = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("size").alias("size"))
    usual = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(totals, "lang")
             .select("lang", "term", share(F.col("n"), F.col("total"), F.col("size")).alias("q")))
    by_term = (shares.join(usual, ["lang", "term"]).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       distance(F.col("p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return by_pair.withColumn("rank", rank).unionByName(by_term.withColumn("rank", rank).where(F.col("rank") <= top_terms))
