"""Best-fit packing of documents into training sequences, with conflicts.

A sequence holds at most one document of a source and one of a duplicate cluster,
which each sequence remembers as bitmaps. Open sequences are ordered by the room
they have left. The search starts at the tightest one that fits and goes on to its
successors until one has no conflict. Stretches of the order in which all sequences
conflict are skipped at once, by the bits that they have in common.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CAPACITY = 2048
# Documents, and bytes of text, that are packed at once, on average.
SHARD, SHARD_BYTES = 4096, 32 << 20
LONGS = pa.list_(pa.int64())
PACKED = pa.schema(
    {"sequence_id": pa.int64(), "n_words": pa.int64(), "doc_ids": LONGS, "first_words": LONGS, "text": pa.string()}
)


class OpenBins:
    """Bins by room left, in a tree whose nodes know the bits all bins below share."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.shared = [-1] * (2 * self.leaves)  # -1 has all bits: nothing to find there
        self.bins: list[list[int]] = [[] for _ in range(self.leaves)]
        self.taken: list[int] = []
        self.room: list[int] = []

    def _update(self, room: int) -> None:
        shared = -1
        for b in self.bins[room]:
            shared &= self.taken[b]
        node = room + self.leaves
        while node and self.shared[node] != shared:
            self.shared[node] = shared
            node >>= 1
            shared = self.shared[2 * node] & self.shared[2 * node + 1] if node else 0

    def _find(self, node: int, low: int, width: int, size: int, bits: int) -> int:
        """The tightest bin with room for ``size`` and none of ``bits``, or -1."""
        if low + width <= size or self.shared[node] & bits:
            return -1
        if width == 1:
            return next((b for b in self.bins[low] if not self.taken[b] & bits), -1)
        half = width // 2
        found = self._find(2 * node, low, half, size, bits)
        return found if found >= 0 else self._find(2 * node + 1, low + half, half, size, bits)

    def place(self, size: int, bits: int, capacity: int) -> int:
        """Put an item into the best bin, a new one if none fits; return the bin."""
        b = self._find(1, 0, self.leaves, size, bits)
        if b < 0:
            b = len(self.taken)
            self.taken.append(0)
            self.room.append(capacity)
        else:
            self.bins[self.room[b]].remove(b)
            self._update(self.room[b])
        self.taken[b] |= bits
        self.room[b] -= size
        self.bins[self.room[b]].append(b)
        self._update(self.room[b])
        return b


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each item, largest items first, ties in the given order. An item
    without a source or cluster (None) doesn't conflict by it."""
    numbers: dict[tuple[int, object], int] = {}
    bins, placed = OpenBins(capacity), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bits = 0
        for key in ((0, sources[i]), (1, clusters[i])):
            if key[1] is not None:
                bits |= 1 << numbers.setdefault(key, len(numbers))
        placed[i] = bins.place(sizes[i], bits, capacity)
    return placed


def pieces(text: str, capacity: int) -> list[tuple[int, str]]:
    """``text`` in pieces of ``capacity`` words, the last one of what is left, each with
    its number of words. White space between pieces goes."""
    found = re.finditer(rf"(?:\S++\s++){{0,{capacity - 1}}}\S++", text)
    return [(len(piece.split()), piece) for piece in (match[0] for match in found)]


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, shard: int = SHARD, clusters: DataFrame | None = None
) -> DataFrame:
    """Pack whole texts into sequences of at most ``capacity`` words, a row each.

    ``docs`` has doc_id, text, source and cluster; other columns are ignored. The
    cluster may come from ``clusters`` (doc_id, cluster) instead, which are joined with
    the texts where these are packed, so that texts move once, not twice. Longer texts
    are cut into pieces. Columns: sequence_id; n_words; doc_ids, and the first word of
    each one's piece as first_words; text, the pieces joined by empty lines.
    Words are parted by white space, and a piece keeps the white space within it.
    Texts that are null or hold no word need no room and are left out. Documents are
    spread over shards by a hash of their id, and each shard is packed by itself, so
    no task grows with the table or with the length of its texts. Only a shard's own
    sequences stay partly filled. Rows that repeat a doc_id are packed each.
    """
    own = ["cluster"] if clusters is None else []
    rows = docs.select("doc_id", "text", F.col("source").cast("string").alias("source"), *own)
    total = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = max(1, -(-total[0] // shard), -(-total[1] // SHARD_BYTES))

    def pack(rows: pa.Table) -> pa.Table:
        ids, sizes, sources, clusters, firsts, texts = [], [], [], [], [], []
        order = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        for row in order.select(["doc_id", "text", "source", "cluster"]).to_batches(max_chunksize=256):
            for doc_id, text, source, cluster in zip(*(column.to_pylist() for column in row.columns)):
                first = 0
                for size, piece in pieces(text, capacity):
                    ids.append(doc_id), sizes.append(size), firsts.append(first), texts.append(piece)
                    sources.append(source), clusters.append(cluster)
                    first += size
        placed = np.array(best_fit(sizes, sources, clusters, capacity), np.int64)
        order = np.argsort(placed, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(placed[order])) + 1) if len(order) else []
        shard_id = rows["shard"][0].as_py()
        return pa.table(
            {
                "sequence_id": [(shard_id << 32) + k for k in range(len(members))],
                "n_words": [sum(sizes[i] for i in m) for m in members],
                "doc_ids": [[ids[i] for i in m] for m in members],
                "first_words": [[firsts[i] for i in m] for m in members],
                "text": ["\n\n".join(texts[i] for i in m) for m in members],
            },
            PACKED,
        )

    def pack_with_clusters(rows: pa.Table, clusters: pa.Table) -> pa.Table:
        if not rows.num_rows:  # Spark gives a side without rows no columns
            return PACKED.empty_table()
        if not clusters.num_rows:
            return pack(rows.append_column("cluster", pa.nulls(rows.num_rows)))
        return pack(rows.join(clusters.select(["doc_id", "cluster"]), "doc_id", use_threads=False))

    number = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")
    full = rows.filter(F.col("text").rlike(r"\S")).select("*", number).groupBy("shard")
    schema = "sequence_id long, n_words long, doc_ids array<long>, first_words array<long>, text string"
    if clusters is None:
        return full.applyInArrow(pack, schema)
    known = clusters.select("doc_id", "cluster", number).groupBy("shard")
    return full.cogroup(known).applyInArrow(pack_with_clusters, schema)
