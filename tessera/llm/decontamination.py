"""Benchmark decontamination: documents that hold a test item, give or take some edits.

A test item that occurs with at most k edits, cut into k + 1 pieces, has a piece
that occurs unchanged.  One automaton finds the pieces of all items in a text;
around each hit, a bit-parallel edit distance decides.  Short items must occur
unchanged and as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import LOWER_ASCII, as_bytes, map_batches, worker_memory

#: Edits allowed, as a share of an item's length.
ERRORS = 0.07
#: Items with fewer characters count only unchanged and as whole words, as parts of words resemble them by chance.
LEAST_CHARS = 15
#: Letters of scripts without blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
#: Characters of test items searched for in one pass over the documents.
PASS_CHARS = 4_000_000

#: ASCII characters other than digits and letters become blanks.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)

FOUND = "key long, item_id long, distance int, start int, n_chars int"


def plain_text(text: bytes) -> str:
    """Lower-case words joined by single blanks, one character per byte."""
    return b" ".join(text.translate(PLAIN).split()).decode("latin-1")


def _characters(plain: str) -> str:
    """A stretch of plain text with one character per character, without any that are cut off."""
    return plain.encode("latin-1").decode("utf-8", "ignore")


def _whole_words(text: str, start: int, stop: int) -> bool:
    """Whether no word of ``text`` goes on across ``start`` or ``stop``."""
    for at in (start, stop):
        sides = _characters(text[max(0, at - 4):at])[-1:], _characters(text[at:at + 4])[:1]
        if all(c.isalnum() and not UNSPACED.match(c) for c in sides):
            return False
    return True


class ItemFinder:
    """Finds test items (``(item_id, plain text)``) in plain texts."""

    def __init__(self, items: list[tuple[int, str]], errors: float):
        self.short = [len(_characters(t)) < LEAST_CHARS for _, t in items]
        self.items = [(i, t, 0 if short else int(errors * len(t)), _places(t)) for (i, t), short in zip(items, self.short)]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget, _) in enumerate(self.items):
            for k in range(budget + 1):
                a, b = k * len(text) // (budget + 1), (k + 1) * len(text) // (budget + 1)
                pieces.setdefault(text[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, found in pieces.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, distance, start, length) of the best place of each item in ``text``."""
        best: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, found in self.automaton.iter(text):
            for n, end in found:
                _, item, budget, places = self.items[n]
                # Hits whose alignments begin within one budget of each other share a window.
                begin = (last + 1 - end) // (budget + 1)
                if (n, begin) in tried or n in best and best[n][0] == 0:
                    continue
                if self.short[n] and not _whole_words(text, last + 1 - end, last + 1):
                    continue
                tried.add((n, begin))
                a = max(0, begin * (budget + 1) - budget)
                window = text[a:(begin + 1) * (budget + 1) + len(item) + budget]
                distance, stop = _closest(places, len(item), window)
                if distance <= budget and (n not in best or distance < best[n][0]):
                    back, length = _closest(_places(item[::-1]), len(item), window[:stop][::-1], distance)
                    best[n] = (back, a + stop - length, length)
        for n, (distance, start, length) in sorted(best.items()):
            yield self.items[n][0], distance, start, length


def _places(item: str) -> dict[str, int]:
    """Per character a bit for each place where ``item`` has it."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    return places


def _closest(places: dict[str, int], length: int, text: str, enough: int = 0) -> tuple[int, int]:
    """The least edit distance of an item to any stretch of ``text``, and where the first such stretch ends.

    Myers' algorithm: the differences between neighbouring cells of a column of
    the distance table are bits of two integers.  Stops at ``enough`` or less.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, distance = full, 0, length
    best, stop = length, 0
    for i, c in enumerate(text, 1):
        same = places.get(c, 0)
        across = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(across | plus) & full, plus & across
        distance += bool(up & top) - bool(down & top)
        if distance < best:
            best, stop = distance, i
            if best <= enough:
                break
        up, down = up << 1, down << 1
        vertical = same | minus
        plus, minus = (down | ~(vertical | up)) & full, up & vertical & full
    return best, stop


def find_test_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                    errors: float = ERRORS) -> DataFrame:
    """One row per document and test item found in it: ``key``, ``item_id``,
    ``distance`` (edits), and ``start`` and ``n_chars`` of the place in the plain text
    (bytes; see ``plain_text``).

    Compared are lower-case words, so layout and punctuation do not count.  Null
    and empty texts hold nothing; null and empty items are not searched
    for, and items under ``LEAST_CHARS`` characters only without edits.  Repeated items are reported each; repeated documents too.  ``key`` and
    ``item_id`` must be integers.  The test items pass through the driver in parts of
    ``PASS_CHARS``, each with a pass over the documents.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    parts, part, size = [], [], 0
    for item in benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator():
        plain = plain_text(item[1].encode())
        if plain:
            part.append((item[0], plain))
            size += len(plain)
        if size >= PASS_CHARS:
            parts.append(part)
            part, size = [], 0
    found = docs.sparkSession.createDataFrame([], FOUND)
    for items in [*parts, part] if part else parts:
        found = found.unionByName(_find_part(rows, items, errors))
    return found.withColumnRenamed("key", key)


def _find_part(rows: DataFrame, items: list[tuple[int, str]], errors: float) -> DataFrame:
    def step(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        finder = worker_memory(f"test items {hash((errors, *items))}", lambda: ItemFinder(items, errors))
        found = [(key, *hit) for key, text in zip(batch["key"].to_pylist(), as_bytes(batch["text"]))
                 for hit in finder.find(plain_text(text))]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found), kinds)],
            ["key", "item_id", "distance", "start", "n_chars"]) if found else None

    return map_batches(rows, step, FOUND)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    return docs.join(find_test_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
