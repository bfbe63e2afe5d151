"""Exact nearest vectors by inner product, with two cover trees.

Queries and vectors are indexed alike: a node covers its points within a radius,
and its children cover them within half of it. The radii bound every inner product
between two nodes, so a pair of nodes is left out when its bound is below the worst
score that the queries in the one already have.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from plume.llm.tables import staged

SCALE = 1024
# Vectors in a tree, and in a node that isn't divided further.
BLOCK, LEAF = 8192, 64
# After so many children, a node whose children cover fewer points each stays whole.
TRIED, COVERED = 32, 4


@dataclass
class Node:
    rows: np.ndarray
    center: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray, leaf: int = LEAF) -> Node:
    """A node over ``rows`` around the first of them. Its children's centers lie
    more than half its radius apart, and each point is under the first that covers
    it. A node whose points are far from each other, as random ones of many dimensions
    are, isn't divided: its parts would be as many and bound nothing."""
    center = points[rows[0]]
    distance = np.sqrt(((points[rows] - center) ** 2).sum(axis=1))
    node = Node(rows, center, float(distance.max()), float(np.sqrt(center @ center)))
    if len(rows) <= leaf or node.radius == 0:
        return node
    left, parts = rows, []
    while len(left):
        if len(parts) >= TRIED and len(rows) - len(left) < COVERED * len(parts):
            return node
        near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= (node.radius / 2) ** 2
        parts.append(left[near])
        left = left[~near]
    node.children = [cover_tree(points, part, leaf) for part in parts]
    return node


@lru_cache(maxsize=8)
def tree_of(points: bytes, count: int) -> Node:
    """The tree over these vectors, built once for all the pairs a process meets."""
    return cover_tree(np.frombuffer(points).reshape(count, -1), np.arange(count))


def _bounds(query: Node, nodes: list[Node]) -> np.ndarray:
    """The largest inner product that points of ``query`` and each node can have."""
    centers = np.array([n.center for n in nodes])
    radius, norm = np.array([n.radius for n in nodes]), np.array([n.norm for n in nodes])
    bound = centers @ query.center + query.radius * norm + radius * query.norm + query.radius * radius
    return bound + 1e-9 * (query.norm + query.radius) * (norm + radius) + 1e-6


class Search:
    """The ``k`` best vectors of each query, better ones replacing worse."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        largest = max(np.abs(queries).max(initial=0), np.abs(points).max(initial=0))
        self.exact = np.float64 if largest**2 * points.shape[1] < 2**53 else np.int64
        self.scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

        self.compared = 0

    def visit(self, query: Node, nodes: list[Node]) -> None:
        """Compare ``query`` with all below ``nodes`` that can still better its worst
        score. Each pair of nodes is bounded once, and the highest bound goes first."""
        bounds = _bounds(query, nodes)
        near = np.flatnonzero(bounds >= self._worst(query))
        if query.children:
            for child in query.children if len(near) else ():
                self.visit(child, [nodes[i] for i in near])
            return
        count = itertools.count()
        waiting = [(-bounds[i], next(count), nodes[i]) for i in near]
        heapq.heapify(waiting)
        while waiting and -waiting[0][0] >= self._worst(query):
            node = heapq.heappop(waiting)[2]
            if not node.children:
                self._compare(query.rows, node.rows)
                continue
            for bound, child in zip(_bounds(query, node.children), node.children):
                heapq.heappush(waiting, (-bound, next(count), child))

    def _worst(self, query: Node) -> int:
        return self.scores[query.rows, -1].min()

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        self.compared += len(queries) * len(rows)
        one, two = self.queries[queries].astype(self.exact), self.points[rows].astype(self.exact)
        scores = (one @ two.T).astype(np.int64)
        scores[self.ids[rows] == self.query_ids[queries, None]] = np.iinfo(np.int64).min
        # Only what reaches the k-th score so far, or here, can be among the best.
        least = self.scores[queries, -1]
        if len(rows) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        at, place = np.nonzero((scores >= least[:, None]) & (scores > np.iinfo(np.int64).min))
        row = np.concatenate([np.repeat(np.arange(len(queries)), self.k), at])
        score = np.concatenate([self.scores[queries].ravel(), scores[at, place]])
        found = np.concatenate([self.found[queries].ravel(), self.ids[rows[place]]])
        order = np.lexsort((found, ~score, row))
        row = row[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < self.k
        self.scores[queries] = score[order][best].reshape(-1, self.k)
        self.found[queries] = found[order][best].reshape(-1, self.k)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors as whole numbers, ``size`` to a row."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lists = part["embedding"].to_pylist()
                width = max(map(len, lists))
                points = np.array([x + [0.0] * (width - len(x)) for x in lists], np.float64)
                points = np.floor(SCALE * points)
                yield pa.RecordBatch.from_pydict(
                    {"ids": [part["vec_id"].to_numpy().tobytes()], "points": [points.tobytes()]}
                )

    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter("vec_id IS NOT NULL").filter(usable).filter(F.coalesce(finite, F.lit(False)))
    return rows.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(join, "ids binary, points binary")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have vec_id and embedding; a component x counts as floor(1024 x).
    Columns: query_id; rank from 1; vec_id; score. Equal scores go to the smaller
    vec_id, a query never finds its own id, and it gets fewer rows if there are no
    more vectors. Repeated rows each take a rank of their own. Vectors that are null or empty, or hold a null or a number that
    isn't finite, take no part; a shorter vector counts as ending in zeros.
    Queries meet all vectors block by block, and only each block's best go on.
    """
    data = staged(_blocks(vectors, BLOCK).withColumn("slot", F.monotonically_increasing_id()), "vector-blocks")
    slots = data.select("slot")
    asked = staged(_blocks(queries, BLOCK), "query-blocks").select(F.col("ids").alias("q_ids"), F.col("points").alias("q"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[x], np.int64) for x in ("ids", "q_ids"))
                points = np.frombuffer(row["points"]).reshape(len(ids), -1)
                asking = np.frombuffer(row["q"]).reshape(len(query_ids), -1)
                width = max(points.shape[1], asking.shape[1])
                points, asking = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (points, asking))
                found = Search(asking, query_ids, points, ids, k)
                found.visit(tree_of(asking.tobytes(), len(asking)), [tree_of(points.tobytes(), len(points))])
                one, place = np.nonzero(found.found < np.iinfo(np.int64).max)
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": query_ids[one],
                        "vec_id": found.found[one, place],
                        "score": found.scores[one, place],
                    }
                )

    met = asked.crossJoin(slots).join(data, "slot").select("ids", "points", "q_ids", "q")
    best = met.repartition(F.xxhash64("ids", "q_ids")).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
