"""Exact byte-pair encoding by backtracking, and decoding by an offset table.

The merges of a byte-pair vocabulary decide whether two tokens can stand side
by side. A text's encoding is the only sequence in which every neighbouring
pair can, so it is found from left to right: take the longest token that
matches, fall back to shorter ones where the pair is impossible, and step back
where none fits. Every position is given up at most once, so time is linear.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from plume.llm.words import only, text_slices

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
# Encoded texts that one task remembers in each table, which is emptied when full:
# about 100 MB.
MEMORY = 500_000

# White space as Unicode defines it, which is what byte-level splitting uses.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNK = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# Contractions, letters, numbers, other signs, white space.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(kept)]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def codec(tokenizer: bytes) -> Codec:
    """The codec of a byte-level BPE tokenizer file's content, once per process."""
    return Codec(json.loads(tokenizer))


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        self.split = regex.compile(PIECE).findall
        self.letters = [letters[b] for b in range(256)]
        self.ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = "|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.marks = re.compile(f"({names})") if names else None
        # Of each token: the rank and the two parts of the merge that makes it.
        self.rank = dict.fromkeys(self.letters, -1)
        self.parts: dict[str, tuple[str, str]] = {}
        self.merge_rank: dict[tuple[str, str], int] = {}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.matcher = ahocorasick.Automaton()
        for name in self.letters:
            self.matcher.add_word(name, name)
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merge_rank[left, right] = rank
            # Tokens that merging never arrives at are left out.
            if left + right not in self.rank and self._border_holds(left, right, rank):
                self.rank[left + right] = rank
                self.parts[left + right] = left, right
                self.matcher.add_word(left + right, left + right)
        self.matcher.make_automaton()
        # Of each token: the longest other one that it begins with.
        self.shorter = {
            name: next((name[:k] for k in range(len(name) - 1, 0, -1) if name[:k] in self.rank), None)
            for name in self.rank
        }
        self.pieces = Memo(lambda piece: ",".join(map(str, self.encode_piece(piece))))
        self.known = Memo(self._encode_chunk)
        self._offsets(letters)

    def _offsets(self, letters: dict[int, str]) -> None:
        """All tokens' bytes in one string, and where each token's begin."""
        to_byte = {c: b for b, c in letters.items()}
        size = 1 + max([*self.ids.values(), *self.special.values()], default=-1)
        spelled = [b""] * size
        for name, i in self.ids.items():
            spelled[i] = bytes(map(to_byte.__getitem__, name))
        for name, i in self.special.items():
            spelled[i] = name.encode()
        self.starts = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])
        self.blob = np.frombuffer(b"".join(spelled), np.uint8)

    def _border_holds(self, a: str, b: str, limit: float) -> bool:
        """Whether merging ``a + b`` from bytes keeps the border between them
        while merges rank below ``limit``.

        Both are taken apart, latest merge first. The border falls if the pieces
        that touch it would merge before the step just undone; of equal merges,
        the one further left goes first."""
        while self.merge_rank.get((a, b), limit) >= limit:
            if self.rank[a] > self.rank[b]:
                limit = self.rank[a]
                a = self.parts[a][1]
            elif self.rank[b] >= 0:
                limit = self.rank[b] + 1
                b = self.parts[b][0]
            else:
                return True
        return False

    def fits(self, left: str, right: str) -> bool:
        """The pair table: whether ``right`` can follow ``left`` in an encoding."""
        found = self.compatible.get((left, right))
        if found is None:
            if len(self.compatible) >= MEMORY:
                self.compatible.clear()
            found = self.compatible[left, right] = self._border_holds(left, right, math.inf)
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, which merges never cross."""
        text = "".join([self.letters[b] for b in piece.encode()])
        if text in self.rank:
            return [self.ids[text]]
        # At each place the longest token not tried yet; longer ones end, and so come, later.
        untried = {end + 1 - len(name): name for end, name in self.matcher.iter(text)}
        dead = bytearray(len(text) + 1)
        chosen: list[str] = []
        pos = 0
        while pos < len(text):
            name = untried[pos]
            while name and (dead[pos + len(name)] or chosen and not self.fits(chosen[-1], name)):
                name = self.shorter[name]
            if name:
                untried[pos] = self.shorter[name]
                chosen.append(name)
                pos += len(name)
            else:
                untried[pos] = None
                dead[pos] = 1
                pos -= len(chosen.pop())
        return [self.ids[name] for name in chosen]

    def _encode_chunk(self, chunk: str) -> str:
        return ",".join([self.pieces[piece] for piece in self.split(chunk)])

    def encode(self, text: str) -> str:
        """The text's token ids in decimal, joined by commas."""
        found = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                found.append(str(self.special[part]))
            else:
                found.extend(map(self.known.__getitem__, CHUNK.findall(part)))
        return ",".join(found)

    def decode(self, ids: str) -> bytes:
        """The UTF-8 text of ids in decimal. Bytes that are no UTF-8 become U+FFFD."""
        if not ids:
            return b""
        tokens = np.fromstring(ids, np.int64, sep=",")
        starts = self.starts[tokens]
        sizes = self.starts[tokens + 1] - starts
        shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.blob[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace").encode()


class Memo(dict):
    """Results of ``work`` by argument, emptied when ``MEMORY`` are held."""

    def __init__(self, work: Callable[[str], str]):
        super().__init__()
        self.work = work

    def __missing__(self, key: str) -> str:
        if len(self) >= MEMORY:
            self.clear()
        found = self[key] = self.work(key)
        return found


def encode_documents(docs: DataFrame, tokenizer_file: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again, and return a row each.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text in UTF-8), and with ``keep_ids`` the ids
    themselves as ``ids``, an array. ``tokenizer_file`` is a byte-level BPE file,
    read once by the driver. Special tokens written out in a text get their own
    id. A null or empty text has no tokens and decodes to nothing.
    """
    with open(tokenizer_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = SCHEMA + ", ids array<int>" * keep_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(content.value)
        for batch in text_slices(batches):
            texts = [text or "" for text in batch["text"].to_pylist()]
            ids = [tool.encode(text) for text in texts]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([x.count(",") + 1 if x else 0 for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(tool.decode(x)).hexdigest() for x in ids],
            }
            if keep_ids:
                columns["ids"] = pa.array([[int(i) for i in x.split(",") if i] for x in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return only(docs, "doc_id", "text").mapInArrow(encode, schema)
