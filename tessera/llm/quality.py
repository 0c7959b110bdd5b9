"""Quality rules in two parts: plain counts, and a comparison with trusted documents.

The comparison asks whether a document's words and word pairs, hashed into buckets,
are more likely under the distribution of trusted documents or under that of the
whole corpus.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.files import stored
from tessera.operators.ordering import global_index

#: Buckets that words and word pairs are hashed into.  Each task counts them apart and holds all their
#: weights, so a number that followed the corpus would make what tasks exchange grow as its square.
BUCKETS = 1 << 17
#: Weights are whole multiples of this, so that their sums do not depend on the order.
UNIT = 1e-9
#: Trusted documents are dealt to so many folds.  There is a set of weights without each fold.
FOLDS = 5
#: At most one in so many trusted documents of a fold is below the fold's threshold.
TRUSTED_LOST = 1000
#: Bits of the filter for the keys of trusted documents: 2 MB, whatever the corpus.
FILTER_BITS = 1 << 24

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


def split_words(text: Column) -> Column:
    """The words of ``text``: runs without ASCII white space."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))


def _later(values: str, step: int) -> Column:
    """The array column without its first ``step`` elements."""
    return F.slice(values, step + 1, F.size(values))


def _joined(left: str, right: str, step: int) -> Column:
    """Hashes of each element of ``left`` with the element of ``right`` that is ``step`` places later."""
    length = F.greatest(F.size(right) - step, F.lit(0))
    return F.zip_with(F.slice(left, 1, length), _later(right, step), lambda a, b: F.xxhash64(a, b))


def word_columns(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``_words``, their hashes ``_h`` and ``_pairs``, the hashes of word pairs."""
    return (docs.withColumn("_words", split_words(F.coalesce(F.col(text), F.lit(""))))
            .withColumn("_h", F.transform("_words", lambda w: F.xxhash64(w)))
            .withColumn("_pairs", _joined("_h", "_h", 1)))


def likelihood_weights(features: DataFrame) -> DataFrame:
    """Per ``bucket`` the logarithm of its share among trusted documents over its share in the corpus.

    ``features`` has a row per word and word pair: ``bucket``, and the ``fold`` of its
    document, null if that is not trusted.  ``w0``, ``w1`` and so on are the weights
    without the trusted documents of that fold, in ``UNIT``.
    """
    folds = [f"t{i}" for i in range(FOLDS)]
    counts = stored(features.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("fold") == i).alias(t) for i, t in enumerate(folds)]))
    n, *trusted = (x or 0 for x in counts.select(F.sum("n"), *map(F.sum, folds)).first())
    known = sum(trusted) > max(trusted)

    def weight(i: int) -> Column:
        t, total = sum(F.col(x) for x in folds if x != folds[i]), sum(trusted) - trusted[i]
        ratio = F.log((t + 1) / (total + BUCKETS)) - F.log((F.col("n") + 1) / (n + BUCKETS))
        return F.round((ratio if known else F.lit(0.0)) / UNIT).cast("long").alias(f"w{i}")

    return counts.select("bucket", *map(weight, range(FOLDS)))


def trusted_documents(docs: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``key`` and ``fold`` of all trusted documents, which are dealt evenly."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select(key)
    ids = docs.select(key).join(good, key, "left_semi").distinct().withColumn("_h", F.xxhash64(key))
    return stored(global_index(ids, ["_h", key], "_place").select(key, (F.col("_place") % FOLDS).cast("int").alias("fold")))


def mark_trusted(docs: DataFrame, trusted: DataFrame, key: str) -> DataFrame:
    """``docs`` with the ``fold`` of ``trusted``, null for all other documents.

    A filter of fixed size says of most others that they are not trusted, so that
    their texts need not be shuffled for the join.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6).alias("_word"), F.expr("shiftleft(1L, cast(_place & 63 as int))")
    bits = (trusted.select(word, place.alias("_place")).groupBy("_word").agg(F.bit_or(bit).alias("_bits")))
    looked_up = docs.withColumns({"_place": place, "_word": word}).join(F.broadcast(bits), "_word", "left")
    may_be = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    some = looked_up.where(may_be).select(docs.columns).join(trusted.hint("merge"), key, "left")
    others = looked_up.where(~may_be).select(*docs.columns, F.lit(None).cast("int").alias("fold"))
    return some.select(*docs.columns, "fold").unionByName(others)


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, text: str, key: str) -> DataFrame:
    """``_doc`` (see ``_doc_id``), ``key``, ``score`` and ``by_fold``.

    ``trusted`` has ``key`` and ``fold``.  ``by_fold`` has the mean weight of the
    document's words and word pairs without each fold, ``score`` is the mean of these.
    Documents without words have no row.
    """

    def features(rows: DataFrame, *columns: str) -> DataFrame:
        return (word_columns(rows, text).select(*columns, F.explode(F.concat("_h", "_pairs")).alias("h"))
                .select(*columns, F.pmod("h", F.lit(BUCKETS)).cast("int").alias("bucket")))

    rows = docs.select(key, text)
    # At most BUCKETS rows of a few numbers, so words are weighed where they are.
    weights = F.broadcast(likelihood_weights(features(mark_trusted(rows, trusted, key), "fold")))
    sums = [F.sum(f"w{i}") for i in range(FOLDS)]
    return stored(features(rows.withColumn("_doc", _doc_id(text, key)), "_doc", key).join(weights, "bucket").groupBy("_doc", key)
                  .agg((sum(sums) / (FOLDS * F.count(F.lit(1))) * UNIT).alias("score"),
                       F.array(*[x / F.count(F.lit(1)) * UNIT for x in sums]).alias("by_fold")))


def scores_by_others(ratios: DataFrame, trusted: DataFrame, key: str) -> DataFrame:
    """``fold`` and ``score`` of each trusted document, by the weights without its own fold."""
    return stored(ratios.join(trusted, key).select("fold", F.get("by_fold", F.col("fold")).alias("score")))


def lowest_trusted_score(scores: DataFrame) -> float:
    """The lowest ``score`` to keep: at most one in ``TRUSTED_LOST`` of ``scores`` is below it."""
    lost = -(-scores.count() // TRUSTED_LOST)
    least = scores.orderBy("score").limit(lost).agg(F.max("score")).first()[0]
    return float("-inf") if least is None else least


def score_to_keep(scores: DataFrame) -> float:
    """The mean of the folds' lowest trusted scores, so that no single odd document sets it."""
    found = [lowest_trusted_score(scores.where(F.col("fold") == i)) for i in range(FOLDS)]
    found = [x for x in found if x > float("-inf")]
    return sum(found) / len(found) if found else float("-inf")


def _doc_id(text: str, key: str) -> Column:
    """A hash that only copies with the same key share; their mean weight is the same."""
    return F.xxhash64(key, text)


def quality_rules(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with the counts, the score and the verdict of the quality rules.

    ``labels`` (``key``, ``quality``, ``toxic``) says which documents are trusted:
    good and not toxic ones.  All of them set the weights, and all set the threshold:
    for that, each is scored by weights that it had no part in.  With fewer than two,
    every score is 0 and the counts decide.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in 5-word windows found twice or more), ``base_failed``, ``score`` and
    ``kept``.  A null text counts as empty and fails, as do all under ten words.
    Columns of ``docs`` with one of these names are replaced.
    """
    trusted = trusted_documents(docs, labels, key)
    ratios = likelihood_ratios(docs, trusted, text, key)
    least = score_to_keep(scores_by_others(ratios, trusted, key))

    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    # Sorted by hash, equal windows are neighbours.
    twice = F.zip_with("_placed", _later("_placed", 1), lambda x, y: F.when(x["h"] == y["h"], F.array(x["at"], y["at"])))
    covered = F.zip_with("_again", _later("_again", 1), lambda at, then: F.least(
        F.lit(WINDOW), F.coalesce(then - at, F.lit(WINDOW))))
    return (word_columns(docs.drop("score").withColumn("_doc", _doc_id(text, key)), text)
            .withColumns({"n_words": F.size("_words").cast("long"),
                          "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                          "n_symbols": (F.char_length(whole) - F.char_length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long"),
                          "_lines": lines, "_fours": _joined("_pairs", "_pairs", 2)})
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("_windows", _joined("_fours", "_h", WINDOW - 1))
            # Only documents with a repeated window need their windows sorted.
            .withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
            .withColumn("_again", F.sort_array(F.array_distinct(F.flatten(F.array_compact(twice)))))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .drop("_words", "_h", "_pairs", "_fours", "_lines", "_windows", "_placed", "_again")
            .join(ratios.select("_doc", "score"), "_doc", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
            # The partition id, never negative, keeps a later filter on ``kept`` from being moved
            # below these steps, where it would repeat them all.
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least) & (F.spark_partition_id() >= 0))
            .drop("_doc"))
