"""The binary token file format, and word-wise encoding with the tokenizers library.

A file holds blocks of ``BLOCK`` ids.  A block stores its minimum, the
differences from it packed at the width that fits ``FITTING`` percent of them,
and the differences that do not fit as exceptions with their places.  After the
blocks come their start offsets, the document table (document id and number of
ids) and a footer with the counts.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyarrow import fs
from tokenizers import Tokenizer

from tessera.llm.texts import worker_memory

BLOCK = 4096
FITTING = 95
MAGIC = b"PFORTOK1"
HEADER = "<IIHH"  # ids, minimum, width, exceptions
FOOTER = "<QQQ8s"  # blocks, documents, start of the tables, magic

#: Runs of characters without Unicode's White_Space property.
WORD = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
#: Control characters that ``str.split`` takes for white space and the property does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Distinct words whose ids a worker remembers before it forgets all but those at hand.
REMEMBERED = 400_000


class WordTokenizer:
    """The ``tokenizers`` library with a memory of the words it has encoded.

    Words can be encoded apart only if the tokenizer drops the white space
    between them; with any other tokenizer file, whole texts are encoded.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        parts = json.loads(spec)
        steps = parts["pre_tokenizer"].get("pretokenizers", []) if parts["pre_tokenizer"] else []
        split = steps[0] if steps else {}
        self.by_word = (parts["normalizer"] is not None and split.get("type") == "Split"
                        and split["behavior"] == "Removed" and split["invert"]
                        and "[^\\s\\p{L}\\p{N}]+" in split["pattern"].get("Regex", ""))
        self.added = [t["content"] for t in parts["added_tokens"]]
        self.bytes_of = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(x.ids, "<u4").tobytes() for x in found]
        split = [WORD.findall(t) if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        if len(self.words) > REMEMBERED:
            # The words of these texts stay; most frequent words are among them.
            self.words = {w: self.words[w] for w in set(chain.from_iterable(split)) if w in self.words}
        known = self.words
        self._learn(list(set(chain.from_iterable(split)).difference(known)))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        known, bytes_of, tokenize = self.words, self.bytes_of, self.tokenizer.model.tokenize
        special = re.compile("|".join(map(re.escape, self.added)) or r"(?!)").search
        plain = []
        for word in words:
            if special(word):
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                known[word] = b"".join([bytes_of[i] for i in ids])
            else:
                plain.append(word)
        if not plain:
            return
        # The words go through the library's normaliser and splitter as one text.
        text = self.tokenizer.normalizer.normalize_str(" ".join(plain))
        normal = text.split(" ")
        if len(normal) != len(plain):
            raise ValueError("the tokenizer's normaliser changes where words end")
        pieces: dict[str, bytes] = {}
        found = iter(self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        end = 0
        for word, same in zip(plain, normal):
            end += len(same) + 1
            ids, at = b"", 0
            while at < end - 1:
                piece, (_, at) = next(found)
                if piece not in pieces:
                    pieces[piece] = b"".join([bytes_of[t.id] for t in tokenize(piece)])
                ids += pieces[piece]
            known[word] = ids


def tokenizer(spec: str) -> WordTokenizer:
    """The tokenizer of the file ``spec``, which a worker reads once."""
    return worker_memory(f"word tokenizer {hash(spec)}", lambda: WordTokenizer(spec))


def pack_block(ids: np.ndarray) -> bytes:
    """Up to ``BLOCK`` unsigned 32-bit ids as one block."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype("<u4")
    cut = len(rest) * FITTING // 100
    width = int(np.partition(rest, min(cut, len(rest) - 1))[min(cut, len(rest) - 1)]).bit_length()
    at = np.flatnonzero(rest.astype(np.uint64) >> np.uint64(width))
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width)
    return (struct.pack(HEADER, len(ids), low, width, len(at)) + np.packbits(bits, bitorder="little").tobytes()
            + at.astype("<u2").tobytes() + rest[at].tobytes())


def unpack_block(block: bytes) -> np.ndarray:
    """The ids of a block."""
    n, low, width, n_out = struct.unpack_from(HEADER, block)
    start, packed = struct.calcsize(HEADER), (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(block, np.uint8, packed, start), bitorder="little", count=n * width)
    whole = np.zeros((n, 32), np.uint8)
    whole[:, :width] = bits.reshape(n, width)
    rest = np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()
    at = np.frombuffer(block, "<u2", n_out, start + packed)
    rest[at] = np.frombuffer(block, "<u4", n_out, start + packed + 2 * n_out)
    return rest + np.uint32(low)


class TokenFileWriter:
    """Writes one token file; ``close`` gives it its final name."""

    def __init__(self, path: str):
        self.files, self.path = fs.FileSystem.from_uri(path)
        self.temporary = f"{self.path}.{uuid.uuid4().hex}.tmp"
        self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.starts: list[int] = []
        self.docs: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.n_waiting = self.n_ids = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4))
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        self.n_ids += len(ids) // 4
        if self.n_waiting >= 16 * BLOCK:
            self._write_blocks(self.n_waiting // BLOCK * BLOCK)

    def _write_blocks(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for at in range(0, n, BLOCK):
            self.starts.append(self.out.tell())
            self.out.write(pack_block(ids[at:min(n, at + BLOCK)]))
        self.waiting, self.n_waiting = [ids[n:].tobytes()], len(ids) - n

    def close(self) -> None:
        if self.n_waiting:
            self._write_blocks(self.n_waiting)
        tables = self.out.tell()
        self.out.write(np.array(self.starts, "<u8").tobytes() + np.array(self.docs, "<i8").tobytes())
        self.out.write(struct.pack(FOOTER, len(self.starts), len(self.docs), tables, MAGIC))
        self.out.close()
        self.files.move(self.temporary, self.path)


def read_token_file(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, ids) of each document of a token file, in file order."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as f:
        size = f.size()
        n_blocks, n_docs, tables, magic = struct.unpack(FOOTER, f.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        found = f.read_at(8 * n_blocks + 16 * n_docs, tables)
        starts = [*np.frombuffer(found, "<u8", n_blocks).tolist(), tables]
        docs = np.frombuffer(found, "<i8", 2 * n_docs, 8 * n_blocks).reshape(-1, 2).tolist()
        ids, at, block = np.zeros(0, "<u4"), 0, 0
        for doc_id, n in docs:
            if len(ids) - at < n:
                parts, have = [ids[at:]], len(ids) - at
                while have < n:
                    parts.append(unpack_block(f.read_at(starts[block + 1] - starts[block], starts[block])))
                    have += len(parts[-1])
                    block += 1
                ids, at = np.concatenate(parts), 0
            yield doc_id, ids[at:at + n]
            at += n
