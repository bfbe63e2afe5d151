"""Near duplicates by MinHash with tensored banding.

Two small collections of hashes are computed for each document, and every key of
the first is combined with every key of the second. That gives as many tables as
the product of the two, for minhashes that grow with its square root only.
Documents that share a table key may be near copies; full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from plume.llm.components import connected_components
from plume.llm.tables import staged
from plume.llm.words import only, split_words, text_slices

# Keys in each collection, and minhashes in a key. Two sets that share 80 % of
# their union meet in some table with probability 0.9996, at 85 % 0.99995.
KEYS, ROWS = 12, 3
# Documents compared within one task at a time: by shingle sets, and by sketches.
BLOCK, SKETCHED = 128, 2048
# Shingles compared at a time, so that memory does not grow with texts.
COLUMNS = 1 << 14
COMPARED = ("doc_id", "text", "sketch", "joined")
# Sketches of a pair that is alike enough agree less than expected by this many
# standard deviations about once in a million pairs.
DEVIATIONS = 5

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX_SECOND
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct ``width``-word shingles.
    A text with fewer words has one, all its words; one without words has none."""
    sizes, flat = split_words(texts)
    words = flat.dictionary_encode()
    hashed = np.fromiter(map(xxh64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    hashed = hashed[words.indices.to_numpy()]
    joined = hashed[: max(0, len(hashed) - width + 1)].copy()
    for k in range(1, width):
        joined = _mixed(joined) + hashed[k : k + len(joined)]
    joined = _mixed(joined)
    sets, start = [], 0
    for size in sizes.tolist():
        if size >= width:
            sets.append(np.unique(joined[start : start + size - width + 1]))
        elif size:
            short = np.uint64(size)
            for h in hashed[start : start + size]:
                short = _mixed(np.array([short]))[0] ^ h
            sets.append(np.array([short]))
        else:
            sets.append(np.empty(0, np.uint64))
        start += size
    return sets


def signatures(docs: DataFrame, width: int, keys: int = KEYS, rows: int = ROWS) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set (``f1``,
    ``f2``), ``halves``: the ``keys`` keys of both collections, and ``sketch``: a
    byte of every minhash."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(7).integers(1, 2**63, 2 * keys * rows, np.int64).astype(np.uint64) * 2 + 1
        for batch in text_slices(batches, max_bytes=1 << 20):
            sets = shingle_sets(batch["text"], width)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            prints = np.zeros((2, len(sets)), np.uint64)
            halves = np.zeros((len(sets), 2 * keys), np.uint64)
            sketches = np.zeros((len(sets), len(factors)), np.uint8)
            if len(full):
                flat = np.concatenate(sets)
                starts = np.cumsum(sizes[full]) - sizes[full]
                prints[0, full] = np.add.reduceat(_mixed(flat ^ MIX), starts)
                prints[1, full] = np.add.reduceat(_mixed(flat ^ MIX_SECOND), starts)
                least = np.empty((len(factors), len(full)), np.uint64)
                product = np.empty_like(flat)
                for k, factor in enumerate(factors):
                    np.minimum.reduceat(np.multiply(flat, factor, out=product), starts, out=least[k])
                sketches[full] = (least >> np.uint64(56) ^ least >> np.uint64(13)).astype(np.uint8).T
                joined = least[0::rows]
                for k in range(1, rows):
                    joined = _mixed(joined) + least[k::rows]
                halves[full] = joined.T
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes.astype(np.int64),
                    "f1": prints[0].view(np.int64),
                    "f2": prints[1].view(np.int64),
                    "halves": pa.array(list(halves.view(np.int64)), pa.list_(pa.int64())),
                    "sketch": [row.tobytes() for row in sketches],
                }
            )

    schema = "doc_id long, n_shingles long, f1 long, f2 long, halves array<long>, sketch binary"
    return only(docs, "doc_id", "text").mapInArrow(sign, schema)


def _meetings(signed: DataFrame, keys: int) -> DataFrame:
    """Links between each document and the smallest one in each of its tables'
    buckets: as connected as all pairs in them, and only one for each document.

    Two documents meet in a table only if they share a key of each collection, so
    keys that one document alone has are dropped before the tables are formed."""
    halves = signed.select("doc_id", F.posexplode("halves").alias("k", "half"))
    common = halves.groupBy("k", "half").agg(F.count("*").alias("n")).filter("n > 1")
    kept = halves.join(common, ["k", "half"], "left_semi")
    key = F.struct("k", "half")
    sides = [F.collect_list(F.when(side, key)).alias(name) for name, side in
             (("one", F.col("k") < keys), ("two", F.col("k") >= keys))]
    pairs = kept.groupBy("doc_id").agg(*sides).select("doc_id", "two", F.explode("one").alias("one"))
    pairs = pairs.select("doc_id", "one", F.explode("two").alias("two"))
    in_table = staged(pairs.select(F.xxhash64("one", "two").alias("key"), "doc_id"), "table-keys")
    least = in_table.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last")
    return in_table.join(least, "key").select(F.col("doc_id").alias("a"), "b").filter("a != b").distinct()


def _linked(sets: list[np.ndarray], others: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which sets share enough of their union: pairs of one in ``others`` (row
    numbers) and any. Shared shingles are counted as a matrix product."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single set are in no intersection.
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")[np.count_nonzero(column < 0) :]
    owner, column = owner[order], column[order]
    shared = np.zeros((len(others), len(sets)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        has = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        has[owner[part], column[part] - low] = 1
        shared += has[others] @ has.T
    union = sizes[others][:, None] + sizes[None, :] - shared
    one, two = np.nonzero(100 * shared >= percent * union)
    return others[one], two


def _similar(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that ask, and which rows may be alike with each of them by their
    sketches, but aren't ``joined`` with it yet."""
    sketches = np.array([np.frombuffer(x, np.uint8) for x in rows["sketch"].to_pylist()])
    joined, asks = rows["joined"].to_numpy(), np.flatnonzero(rows["asks"].to_numpy())
    agree = np.zeros((len(asks), len(sketches)), np.uint16)
    for column in sketches.T.copy():
        agree += column[asks, None] == column
    n, p = sketches.shape[1], percent / 100
    least = n * p - DEVIATIONS * (n * p * (1 - p)) ** 0.5
    return asks, (agree >= least) & (joined[asks, None] != joined)


def _smallest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first one that the links ``a``, ``b`` join it with."""
    label = np.arange(n)
    while True:
        least, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def _compare(groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join what is alike within each ``group``, one a row
    at most. Rows marked ``asks`` are compared with all that may be alike."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id").combine_chunks()
        asks, similar = _similar(rows, percent)
        used = np.flatnonzero(np.bincount(asks[similar.any(axis=1)], minlength=rows.num_rows) + similar.any(axis=0))
        ids = rows["doc_id"].to_numpy()[used]
        if not len(used):
            return pa.table({"a": ids, "b": ids})
        sets = shingle_sets(rows["text"].combine_chunks().take(pa.array(used)), width)
        one, two = _linked(sets, np.flatnonzero(np.isin(used, asks)), percent)
        first = ids[_smallest(one, two, len(ids))]
        return pa.table({"a": ids[first != ids], "b": first[first != ids]})

    return groups.groupBy("group").applyInArrow(compare, "a long, b long")


def _narrowed(groups: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join what may be alike within each ``group`` by
    sketches alone, one a row at most."""

    def narrow(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id").combine_chunks()
        asks, similar = _similar(rows, percent)
        one, two = np.nonzero(similar)
        ids = rows["doc_id"].to_numpy()
        first = ids[_smallest(asks[one], two, len(ids))]
        return pa.table({"a": ids[first != ids], "b": first[first != ids]})

    return groups.groupBy("group").applyInArrow(narrow, "a long, b long")


def _block(salt: int, blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), blocks)


def _meeting(every: DataFrame, apart: DataFrame, size: int, columns: tuple[str, ...]) -> DataFrame:
    """Groups of up to about ``2 * size`` rows in which each row of ``apart``, which
    ``asks``, meets each row of ``every`` with the same ``component`` once."""

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("component").agg(F.ceil(F.count("*") / size).alias(name))

    counts = staged(parts(every, "blocks").join(parts(apart, "chunks"), "component"), "block-counts")
    every = every.select("component", *columns).join(counts, "component").withColumn("block", _block(4, F.col("blocks")))
    apart = apart.select("component", *columns).join(counts, "component").withColumn("chunk", _block(5, F.col("chunks")))
    every = every.select("*", F.explode(F.expr("sequence(0L, chunks - 1)")).alias("chunk"), F.lit(False).alias("asks"))
    apart = apart.select("*", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), F.lit(True).alias("asks"))
    group = F.struct("component", "block", "chunk").alias("group")
    return every.select(group, *columns, "asks").unionByName(apart.select(group, *columns, "asks"))


def near_duplicate_links(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join all near copies among documents of one cluster. ``clusters``
    has each document's ``id``, ``component`` and ``sketch``.

    Clusters of up to ``BLOCK`` documents are compared whole. Larger ones are cut
    into blocks, three times at random, which joins most copies of one text. What is
    still apart from a cluster's largest group is held against all the cluster by
    sketches, and by shingle sets where these are similar, so no link between groups
    is missed."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = clusters.join(staged(sizes, "cluster-sizes"), "component")
    members = only(docs, "doc_id", "text").join(placed.withColumnRenamed("id", "doc_id"), "doc_id")
    members = staged(members.withColumn("joined", F.col("doc_id")), "cluster-texts")
    large = members.filter("blocks > 1")

    def within(rows: DataFrame, salt: int) -> DataFrame:
        group = F.struct("component", _block(salt, F.col("blocks")).alias("block")).alias("group")
        return _compare(rows.select(group, *COMPARED, F.lit(True).alias("asks")), width, percent)

    links = staged(within(members, 1).unionByName(within(large, 2)).unionByName(within(large, 3)), "near-links")
    if large.isEmpty():
        return links
    joined = staged(connected_components(links), "near-groups").withColumnRenamed("component", "joined")
    large = large.drop("joined").join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    large = staged(large.withColumn("joined", F.coalesce("joined", "doc_id")).drop("blocks"), "large-clusters")
    counts = large.groupBy("component", "joined").count()
    main = counts.groupBy("component").agg(F.max_by("joined", F.struct("count", "joined")).alias("main"))
    apart = large.join(F.broadcast(staged(main, "main-groups")), "component").filter("joined != main")
    sketched = _narrowed(_meeting(large, apart, SKETCHED, ("doc_id", "sketch", "joined")), percent)
    similar = staged(connected_components(sketched), "similar-groups").withColumnRenamed("id", "doc_id")
    large, apart = (rows.drop("component").join(similar, "doc_id") for rows in (large, apart))
    return links.unionByName(_compare(_meeting(large, apart, BLOCK, COMPARED), width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, keys: int = KEYS) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have at least
    ``percent`` % of their union in common, directly or through others.

    Columns: doc_id; n_shingles; component_id, the smallest doc_id in the group;
    kept, true for that document alone. Words are lower-cased (A-Z). A text with
    fewer words counts as one shingle; a null text or one without words has none
    and stands alone. ``doc_id`` must be unique; other columns are ignored.
    """
    signed = staged(signatures(docs, width, keys), "signatures")
    full = signed.filter("n_shingles > 0")
    copies = full.groupBy("f1", "f2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = staged(copies.drop("n"), "copies")
    known = full.join(copies, ["f1", "f2"], "left").withColumn("first", F.coalesce("first", "doc_id"))
    known = staged(known.select("doc_id", "first", "halves", "sketch"), "firsts")
    firsts = known.filter("doc_id = first")
    clusters = connected_components(_meetings(firsts, keys))
    clusters = clusters.join(firsts.select(F.col("doc_id").alias("id"), "sketch"), "id")
    links = near_duplicate_links(docs, staged(clusters, "clusters"), width, percent)
    groups = staged(connected_components(links), "groups").withColumnRenamed("id", "first")
    found = known.select("doc_id", "first").join(groups, "first", "left")
    found = found.select("doc_id", F.coalesce("component", "first").alias("component_id"))
    result = signed.select("doc_id", "n_shingles").join(staged(found, "components"), "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
