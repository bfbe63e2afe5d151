"""Centroid clustering with Orchard's search for the nearest centroid.

Every centroid has a list of the others, nearest first. A vector walks the list of
the centroid it holds, jumps to the list of a closer one when it meets it, and stops
where a list's next centroid lies further than twice the distance held: by the
triangle inequality nothing behind it can be as close. Vectors are integers, so
distances, ties and means are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plume.llm.tables import staged


def grid_vectors(rows: DataFrame, size: int, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale`` rounded down. Vectors
    that are null, of another size, or hold a null, NaN or infinity are left out."""
    values = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = rows.filter(F.coalesce((F.size("embedding") == size) & finite, F.lit(False)))
    return kept.select("vec_id", F.transform(values, lambda v: F.floor(v * scale).cast("long")).alias("x"))


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each row of ``x`` its nearest centroid (of equally near ones the first)
    and the squared distance; and how many distances that took."""
    count, k = len(x), len(centroids)
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
    np.fill_diagonal(apart, -1)  # each list begins with its own centroid
    lists = np.argsort(apart, axis=1, kind="stable")
    gaps = np.take_along_axis(apart, lists, 1)
    held, place = np.zeros(count, np.int64), np.ones(count, np.int64)
    best = ((x - centroids[0]) ** 2).sum(1)
    seen = np.zeros((count, k), bool)
    seen[:, 0] = True
    measured, walking = count, np.arange(count)
    while len(walking := walking[place[walking] < k]):
        at = held[walking], place[walking]
        walking = walking[gaps[at] <= 4 * best[walking]]
        met = lists[held[walking], place[walking]]
        place[walking] += 1
        new = ~seen[walking, met]
        rows, met = walking[new], met[new]
        seen[rows, met] = True
        distance = ((x[rows] - centroids[met]) ** 2).sum(1)
        measured += len(rows)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (met < held[rows]))
        rows = rows[closer]
        held[rows], best[rows], place[rows] = met[closer], distance[closer], 1
    return held, best, measured


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def cluster_sums(points: DataFrame, centroids: np.ndarray) -> list[tuple[int, int, list[int]]]:
    """Cluster, number of vectors and sum of vectors of each non-empty cluster.
    Tasks add up their own vectors, so a few rows leave each of them."""
    k, size = centroids.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            x = _vectors(batch, size)
            held, _, _ = nearest_centroids(x, centroids)
            counts += np.bincount(held, minlength=k)
            np.add.at(sums, held, x)
        full = np.flatnonzero(counts)
        columns = [pa.array(full), pa.array(counts[full]), pa.array(list(sums[full]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

    parts = points.select("x").mapInArrow(add, "cluster long, n long, total array<long>")
    totals = [F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(size)]
    rows = parts.groupBy("cluster").agg(F.sum("n"), *totals).collect()
    return [(row[0], row[1], list(row[2:])) for row in rows]


def cluster_vectors(rows: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> DataFrame:
    """Cluster the vectors in ``embedding`` around at most ``k`` centroids.

    The first centroids are the vectors whose ids, written behind the ``seed``, have
    the smallest SHA-256. Each round moves every centroid to the mean of its vectors,
    rounded down; one without vectors stays. Only the centroids, ``k`` vectors, reach
    the driver.

    Returns for each vector: ``vec_id``, ``cluster``, ``distance`` (squared, on the
    integer grid of :func:`grid_vectors`), ``cluster_inertia`` and ``inertia`` (the
    distances summed over the cluster and over all) and ``centroid_sha256``, which
    tells equal centroids of two runs. Vectors left out by :func:`grid_vectors` have
    no row; repeated rows each have one. Distances are exact while components stay
    below 2^19 in size."""
    spark = rows.sparkSession
    points = staged(grid_vectors(rows, size), "grid-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order, "x").limit(k).select("x").collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([row["x"] for row in first], np.int64)
    for _ in range(rounds):
        for cluster, n, total in cluster_sums(points, centroids):
            centroids[cluster] = [t // n for t in total]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, best, _ = nearest_centroids(_vectors(batch, size), centroids)
            columns = [batch["vec_id"], pa.array(held.astype(np.int32)), pa.array(best)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    found = staged(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance")).collect()
    whole = sum(row[1] for row in sums)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(row[0], row[1], whole, digests[row[0]]) for row in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # At most k rows, whatever the number of vectors.
    return found.join(F.broadcast(about), "cluster").select(*[part.split()[0] for part in result.split(", ")])
