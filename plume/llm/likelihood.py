"""Text likelihood from a subword lattice.

An existing vocabulary of byte strings spans a lattice over each word: every way
to cut it into pieces is a path, weighted by the pieces' unigram probabilities.
The forward recursion adds up all paths in log space, so a word's probability does
not hang on one segmentation. Words are scored once each, not once for each time
that they are written.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from plume.llm.tables import staged
from plume.llm.words import split_words, text_slices

# Passes of re-estimation.
ROUNDS = 2
# Words that are laid side by side, at most, counted in bytes.
LATTICE_BYTES = 1 << 19
PACK_BYTES = 12 << 20


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file (base64 and rank on each line), by rank."""
    with open(path, "rb") as file:
        ranked = [line.split() for line in file if line.strip()]
    return [base64.b64decode(piece) for piece, _ in sorted(ranked, key=lambda x: int(x[1]))]


class Lattice:
    """The pieces as a tree of bytes, walked for many words at once."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for number, piece in enumerate(pieces):
            node = 0
            # White space is found at the start of a word only.
            if piece and len(piece[1:].split()) <= 1 and not piece[1:2].isspace():
                for byte in piece:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                ends[node] = number
        self.next = np.zeros((len(children), 256), np.int32)
        for node, following in enumerate(children):
            self.next[node, list(following)] = list(following.values())
        self.piece = np.full(len(children), -1)
        self.piece[list(ends)] = list(ends.values())

    def edges(self, words: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in words of equal length (a row of bytes each): start, size,
        the rows that have a piece there, and which piece each has."""
        found = []
        for start in range(words.shape[1]):
            rows, node = np.arange(len(words)), np.zeros(len(words), np.int32)
            for size in range(1, words.shape[1] - start + 1):
                node = self.next[node, words[rows, start + size - 1]]
                on = np.flatnonzero(node)
                if not len(on):
                    break
                rows, node = rows[on], node[on]
                piece = self.piece[node]
                full = np.flatnonzero(piece >= 0)
                if len(full):
                    found.append((start, size, rows[full], piece[full]))
        return found


@lru_cache(maxsize=1)
def lattice_of(pieces: tuple[bytes, ...]) -> Lattice:
    """The lattice of these pieces, built once per process."""
    return Lattice(list(pieces))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of equal length, each with a space before it, as bytes."""
    spaced = pc.binary_join_element_wise(" ", words, "")
    offsets = np.frombuffer(spaced.buffers()[1], np.int32)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], np.uint8)
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = int(sizes[part[0]])
        step = max(1, LATTICE_BYTES // size)
        for k in range(0, len(part), step):
            rows = part[k : k + step]
            yield rows, data[offsets[rows][:, None] + np.arange(size)]


def word_log_probabilities(lattice: Lattice, logs: np.ndarray, words: pa.Array) -> np.ndarray:
    """Natural log of each word's probability, over all its segmentations."""
    result = np.zeros(len(words))
    for rows, data in _by_length(words) if len(words) else ():
        ahead = np.full((data.shape[1] + 1, len(rows)), -np.inf)
        ahead[0] = 0
        for start, size, at, piece in lattice.edges(data):
            ahead[start + size, at] = np.logaddexp(ahead[start + size, at], ahead[start, at] + logs[piece])
        result[rows] = ahead[-1]
    return result


def expected_pieces(lattice: Lattice, logs: np.ndarray, words: pa.Array) -> np.ndarray:
    """How often each piece is used in the words, each taken once, over all
    segmentations by their probability."""
    used = np.zeros(len(logs))
    for rows, data in _by_length(words) if len(words) else ():
        ahead = np.full((data.shape[1] + 1, len(rows)), -np.inf)
        behind = ahead.copy()
        ahead[0] = behind[-1] = 0
        edges = lattice.edges(data)
        for start, size, at, piece in edges:
            ahead[start + size, at] = np.logaddexp(ahead[start + size, at], ahead[start, at] + logs[piece])
        for start, size, at, piece in reversed(edges):
            share = behind[start + size, at] + logs[piece]
            weight = np.exp(ahead[start, at] + share - ahead[-1, at])
            used += np.bincount(piece, weight, len(used))
            behind[start, at] = np.logaddexp(behind[start, at], share)
    return used


def _packs(docs: DataFrame) -> DataFrame:
    """Documents in packs, each with a dictionary of its words: one row for each
    pack, whose words are numbers into the dictionary."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, max_bytes=PACK_BYTES):
            sizes, flat = split_words(batch["text"])
            words = flat.dictionary_encode()
            word = words.indices.to_numpy().astype(np.int32)
            learns = np.repeat(batch["learns"].to_numpy(zero_copy_only=False), sizes)
            counts = np.bincount(word[learns], minlength=len(words.dictionary))
            one = {
                "pack": [number],
                "doc_ids": [batch["doc_id"].to_numpy().astype(np.int64).tobytes()],
                "sizes": [sizes.astype(np.int32).tobytes()],
                "numbers": [word.tobytes()],
                "words": pa.ListArray.from_arrays([0, len(counts)], words.dictionary),
                "counts": pa.ListArray.from_arrays([0, len(counts)], pa.array(counts, pa.int64())),
            }
            number += 1
            yield pa.RecordBatch.from_pydict(one)
            pa.default_memory_pool().release_unused()

    schema = "pack long, doc_ids binary, sizes binary, numbers binary, words array<string>, counts array<long>"
    return docs.select("doc_id", "text", "learns").mapInArrow(pack, schema)


def document_likelihoods(docs: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> DataFrame:
    """Score every whole text, learning from the rows whose ``learns`` is true.

    Tokens are words in lower case (A-Z) and one end for each text. Columns:
    doc_id; n_tokens; n_known, tokens that the learning texts hold; train_tokens,
    all tokens of those texts; base_score, the log10 probability under smoothed
    token counts (0.1 added); score, the log10 probability under the lattice, in
    which learned words are edges too. Piece probabilities start from the
    vocabulary's order, which is by frequency, and are re-estimated ``rounds``
    times from the different words of all learning texts. A null or
    empty text is one end. Needs a non-null doc_id; other columns are ignored.
    """
    spark = docs.sparkSession
    packs = staged(_packs(docs), "word-packs")
    entries = packs.select("pack", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "word"))
    entries = entries.select("pack", "number", "word.words", "word.counts").withColumnRenamed("words", "word")
    vocabulary = staged(entries.groupBy("word").agg(F.sum("counts").alias("count")), "word-counts")
    n_learned = docs.agg(F.count_if("learns")).first()[0]
    total, distinct = vocabulary.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    n_tokens = (total or 0) + n_learned
    distinct = (distinct or 0) + (n_learned > 0)

    shared = spark.sparkContext.broadcast(tuple(pieces))
    weights = 1 / (np.arange(len(pieces)) + 10.0)
    logs = np.log(weights / weights.sum())

    def estimate(logs: np.ndarray) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, used = lattice_of(shared.value), np.zeros(len(logs))
            for batch in batches:
                used += expected_pieces(lattice, logs, batch["word"])
            yield pa.RecordBatch.from_pydict({"piece": np.arange(len(used)), "used": used})

        parts = vocabulary.filter("count > 0").mapInArrow(count, "piece long, used double")
        found = parts.groupBy("piece").agg(F.sum("used").alias("used")).toPandas()
        used = np.full(len(logs), 0.1)
        used[found["piece"]] += found["used"]
        return np.log(used / used.sum())

    for _ in range(rounds):
        logs = estimate(logs)
    # A word that was learned is also an edge of its own, across the whole lattice.
    # The lattice gets as much weight as the learning texts had different tokens.
    weight = max(distinct, 1)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(shared.value)
        for batch in batches:
            log = np.log(weight) + word_log_probabilities(lattice, logs, batch["word"])
            with np.errstate(divide="ignore"):
                log = np.logaddexp(np.log(batch["count"].to_numpy()), log) - np.log(n_tokens + weight)
            yield pa.RecordBatch.from_pydict(
                {"word": batch["word"], "count": batch["count"], "log": log / np.log(10)}
            )

    end = np.log10(max(n_learned, 0.1) / (n_tokens + weight))
    scored = staged(vocabulary.mapInArrow(score_words, "word string, count long, log double"), "word-scores")
    known = entries.select("pack", "number", "word").join(scored, "word").select(F.col("pack").alias("in_pack"), "number", "count", "log")

    def base(count: np.ndarray | float) -> np.ndarray:
        return np.log10((count + 0.1) / (n_tokens + 0.1 * (distinct + 1)))

    def add_up(pack: pa.Table, words: pa.Table) -> pa.Table:
        number = words["number"].to_numpy()
        count, log = np.zeros(len(number)), np.zeros(len(number))
        count[number], log[number] = words["count"].to_numpy(), words["log"].to_numpy()
        columns: dict[str, list] = {name: [] for name in ("doc_id", "n_tokens", "n_known", "base_score", "score")}
        for ids, sizes, word in zip(*(pack[x].to_pylist() for x in ("doc_ids", "sizes", "numbers"))):
            sizes, word = np.frombuffer(sizes, np.int32), np.frombuffer(word, np.int32)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            columns["doc_id"].append(np.frombuffer(ids, np.int64))
            columns["n_tokens"].append(sizes + 1)
            columns["n_known"].append(np.bincount(rows, count[word] > 0, len(sizes)) + (n_learned > 0))
            columns["base_score"].append(np.bincount(rows, base(count)[word], len(sizes)) + base(n_learned))
            columns["score"].append(np.bincount(rows, log[word], len(sizes)) + end)
        types = {"doc_id": np.int64, "n_tokens": np.int64, "n_known": np.int64}
        return pa.table({k: np.concatenate(v).astype(types.get(k, np.float64)) for k, v in columns.items()})

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    texts = packs.select("pack", "doc_ids", "sizes", "numbers").groupBy("pack")
    result = texts.cogroup(known.groupBy("in_pack")).applyInArrow(add_up, schema)
    columns = ["doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"]
    return result.select(*columns)
