"""Licence scans: phrases that name a licence, and notices that resemble a standard one.

The second part is an exact set-similarity join.  A block of text matches a notice
if it contains at least ``CONTAINED`` of the notice's distinct words.  With words
ordered by how rare they are in the corpus, such a block must hold one of the
notice's first few words, so most documents are ruled out by a look at those.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.license_notices import NOTICES
from tessera.llm.texts import LOWER_ASCII, as_bytes, map_batches

#: Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Share of a notice's distinct words that a matching block contains.
CONTAINED = 0.8
#: A word is a run of ASCII digits, letters and all characters beyond ASCII.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)

RESULT = ("key long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, notices array<struct<label: string, first_word: bigint, score: double>>")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where the words of a phrase stand in a row."""
    found = []
    for phrase, label in phrases.items():
        sought = phrase.encode().split()
        at = -1
        for _ in range(words.count(sought[0])):
            at = words.index(sought[0], at + 1)
            if words[at:at + len(sought)] == sought:
                found.append((at, label))
    return found


class NoticeIndex:
    """Notices as word sets in one global order, rarest word first."""

    def __init__(self, notices: dict[str, str], frequency: dict[bytes, int], contained: float):
        self.notices = []
        for label, notice in notices.items():
            order = sorted(set(words_of(notice.encode())), key=lambda w: (frequency.get(w, 0), w))
            least = math.ceil(contained * len(order) - 1e-9)
            self.notices.append((label, order, least, len(words_of(notice.encode()))))
        self.rank = {w: i for _, order, _, _ in self.notices for i, w in enumerate(order)}
        self.first = {w for _, order, least, _ in self.notices for w in order[:len(order) - least + 1]}

    def find(self, words: list[bytes]) -> list[tuple[str, int, float]]:
        """(label, first word, containment) of every block that matches a notice.

        A block is a run of as many words as the notice has, or the whole text if that is
        shorter.  Of blocks that overlap, the one that contains most of its notice counts,
        then the one that shares most words with it: a notice may hold all words of another.
        """
        if self.first.isdisjoint(words):
            return []
        matches = []
        for label, order, least, length in self.notices:
            prefix, known, size = set(order[:len(order) - least + 1]), set(order), min(length, len(words))
            # Only blocks with a word of the prefix can match.
            for start, end in _around([at for at, w in enumerate(words) if w in prefix], size, len(words)):
                if end - start < least or not _may_match(order, least, set(words[start:end])):
                    continue
                times, shared = Counter(), 0
                for at in range(start, end):
                    if words[at] in known:
                        shared += not times[words[at]]
                        times[words[at]] += 1
                    if at - size >= start and words[at - size] in known:
                        times[words[at - size]] -= 1
                        shared -= not times[words[at - size]]
                    if at + 1 - size >= start and shared >= least:
                        matches.append((-shared / len(order), -shared, at + 1 - size, label, size))
        found, taken = [], bytearray(len(words))
        for score, _, start, label, size in sorted(matches):
            if taken.find(1, start, start + size) < 0:
                taken[start:start + size] = b"\1" * size
                found.append((label, start, -score))
        return sorted(found)


def _around(places: list[int], size: int, end: int) -> list[tuple[int, int]]:
    """Stretches that hold all blocks of ``size`` words with one of ``places``."""
    stretches: list[tuple[int, int]] = []
    for at in places:
        start = max(0, at - size + 1)
        if stretches and start <= stretches[-1][1]:
            start = stretches.pop()[0]
        stretches.append((start, min(end, at + size)))
    return stretches


def _may_match(order: list[bytes], least: int, words: set[bytes]) -> bool:
    """Whether ``words`` hold ``least`` words of a notice; stops where those to come are too few."""
    shared = 0
    for place, word in enumerate(order):
        shared += word in words
        if shared + len(order) - place - 1 < least:
            return False
    return True


def notice_word_counts(texts: DataFrame, notices: dict[str, str]) -> dict[bytes, int]:
    """In how many documents each word of the notices occurs."""
    vocabulary = {w for n in notices.values() for w in words_of(n.encode())}

    def step(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        counts = Counter(w for text in as_bytes(batch["text"]) for w in vocabulary.intersection(words_of(text)))
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"]) if counts else None

    counted = map_batches(texts, step, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.collect()}


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """Per document what licences it names.

    Returns ``key``, ``n_words``; ``n_base`` places of ``phrases``, ``first_word`` and
    ``last_word`` (their smallest and largest start; null without any), ``base_labels``;
    ``notices`` (label, first word and containment of every matching block); ``labels`` of both
    kinds (distinct, sorted, comma-joined) and ``score``: 1 with a phrase, else the best
    containment, else 0.  Null and empty texts have no words.  ``key`` must be an integer.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    index = NoticeIndex(notices, notice_word_counts(rows.select("text"), notices), contained)
    kinds = (pa.int64(),) * 5 + (pa.string(),) * 2 + (pa.float64(), pa.list_(pa.struct(
        [("label", pa.string()), ("first_word", pa.int64()), ("score", pa.float64())])))
    names = [c.split(" ")[0] for c in RESULT.split(", ")[:9]]

    def scan(key: int, text: bytes) -> tuple:
        words = words_of(text)
        places, blocks = phrase_places(words, phrases), index.find(words)
        starts, named = [at for at, _ in places], {label for _, label in places}
        return (key, len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(named)), ",".join(sorted(named | {b[0] for b in blocks})),
                1.0 if places else max((b[2] for b in blocks), default=0.0),
                [dict(zip(("label", "first_word", "score"), b)) for b in blocks])

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = map(scan, batch["key"].to_pylist(), as_bytes(batch["text"]))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names)

    return map_batches(rows, step, RESULT).withColumnRenamed("key", key)
