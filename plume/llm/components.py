"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plume.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for every
    id in ``links`` (columns ``a`` and ``b``, undirected; loops and repeats do no
    harm).

    Each round points every id to its smallest neighbour or itself and puts the
    pointed-to ids in the links' place, until no links remain. The pointers of
    all rounds, followed in turn, end at the component's smallest id."""
    rounds: list[DataFrame] = []
    links = staged(links.select("a", "b").filter("a != b").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        points = staged(points, "pointers")
        rounds.append(points)
        left = links.join(points, "a").select(F.col("to").alias("a"), F.col("b").alias("old"))
        moved = left.join(points.select(F.col("a").alias("old"), F.col("to").alias("b")), "old")
        links = staged(moved.select("a", "b").filter("a != b").distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = rounds[0].select(F.col("a").alias("id"), F.col("to").alias("component"))
    for points in rounds[1:]:
        step = points.select(F.col("a").alias("component"), "to")
        found = found.join(step, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return found
