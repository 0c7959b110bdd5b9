"""A byte-level BPE encoder and decoder.

Every distinct piece of text is merged once per worker while it is remembered: a segment tree over the
ranks of its adjacent pairs has the leftmost lowest-rank pair at its root, and a
merge changes three leaves and the nodes above them.  The trees of many pieces
are the rows of one NumPy matrix, so a step merges in all of them at once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import numpy as np
import regex

from tessera.llm.texts import worker_memory

#: How byte-level BPE splits text before merging (published with the vocabulary format).
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Distinct pieces whose ids a worker remembers before it forgets all but those at hand.
REMEMBERED = 150_000

NONE = np.iinfo(np.int64).max


class BytePairEncoder:
    """Encodes and decodes as a ``tokenizers`` file of byte-level BPE describes."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model, pre = tokenizer["model"], tokenizer["pre_tokenizer"]
        if (model["type"] != "BPE" or tokenizer["normalizer"] or pre["type"] != "ByteLevel"
                or pre["add_prefix_space"] or not pre["use_regex"] or model.get("ignore_merges")):
            raise ValueError("only plain byte-level BPE files are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in tokenizer["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        to_byte = _byte_letters()
        vocab = {bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items()
                 if all(c in to_byte for c in token)}
        self.added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.bytes_of = {i: b for b, i in vocab.items()} | {i: t.encode() for t, i in self.added.items()}
        self.byte_ids = np.array([vocab[bytes([b])] for b in range(256)], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = ([bytes(to_byte[c] for c in p[k]) for p in pairs] for k in (0, 1))
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in zip(left, right)], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in zip(left, right)], np.int64)
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
                                  + ")") if self.added else None
        self.ids_of: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        split = [self._pieces(t) for t in texts]
        known = self.ids_of
        unseen = {p for pieces in split for p in pieces if p not in known}
        if len(known) + len(unseen) > REMEMBERED:
            # The pieces of these texts stay; most frequent pieces are among them.
            self.ids_of = known = {p: known[p] for pieces in split for p in pieces if p in known}
        known.update((t, np.array([i], "<u4").tobytes()) for t, i in self.added.items())
        new = list(unseen - self.added.keys())
        known.update(zip(new, self._merge([p.encode() for p in new])))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: Iterable[bytes]) -> list[str]:
        """The texts of id sequences as ``encode`` gives them; unknown ids give nothing."""
        token = self.bytes_of
        return [b"".join([token.get(i, b"") for i in np.frombuffer(x, "<u4").tolist()])
                .decode("utf-8", "replace") for x in ids]

    def _pieces(self, text: str) -> list[str]:
        if self.special is None or not any(t in text for t in self.added):
            return PIECE.findall(text)
        return [p for part in self.special.split(text)
                for p in ([part] if part in self.added else PIECE.findall(part))]

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word after all merges."""
        out: list[bytes] = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_width.setdefault(1 << max(1, (len(w) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            rows = max(1, (1 << 17) // width)
            for at in range(0, len(members), rows):
                part = members[at:at + rows]
                for i, ids in zip(part, self._merge_rows([words[i] for i in part], width)):
                    out[i] = ids
        return out

    def _rank_keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """A key per pair that sorts by rank, then by place; ``NONE`` where nothing merges."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.pair_keys, pair), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[found] == pair) & (left >= 0) & (right >= 0),
                        self.pair_ranks[found] * width + at, NONE)

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        n = len(words)
        lengths = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        # One spare column: the place before the first symbol and after the last.
        symbol = np.full((n, width + 1), -1, np.int64)
        symbol[:, :width] = np.where(np.arange(width) < lengths[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), NONE, np.int64)
        tree[:, width:] = self._rank_keys(symbol[:, :width], symbol[:, 1:], np.arange(width), width)
        for level in range(width.bit_length() - 2, -1, -1):
            a, b = 1 << level, 2 << level
            tree[:, a:b] = np.minimum(tree[:, b:2 * b:2], tree[:, b + 1:2 * b:2])
        row = np.flatnonzero(tree[:, 1] != NONE)
        while row.size:
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            follower, leader = after[row, gone], before[row, at]
            symbol[row, at] = self.merged[rank]
            symbol[row, gone] = -1
            after[row, at] = follower
            before[row, follower] = at
            new = symbol[row, at]
            leaves = ((at, self._rank_keys(new, symbol[row, follower], at, width)),
                      (gone, np.full(row.size, NONE)),
                      (leader, self._rank_keys(symbol[row, leader], new, leader, width)))
            for place, key in leaves:
                real = place < width
                r, node = row[real], place[real] + width
                tree[r, node] = key[real]
                while node.size and node[0] > 1:
                    node = node >> 1
                    tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
            row = row[tree[row, 1] != NONE]
        kept = symbol[:, :width] >= 0
        flat = symbol[:, :width][kept].astype("<u4").tobytes()
        ends = 4 * np.cumsum(kept.sum(axis=1))
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def encoder(spec: str) -> BytePairEncoder:
    """The encoder of the tokenizer file ``spec``, which a worker reads once."""
    return worker_memory(f"byte pairs {hash(spec)}", lambda: BytePairEncoder(spec))
