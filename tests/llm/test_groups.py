"""Near copies, shared passages, nearest vectors and packing on small tables."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from plume.llm import jobs, neardup, packing, passages, vectors
from plume.llm.components import connected_components
from plume.session import run_folder

DOCS = "doc_id long, text string, source string, cluster long, b string"


def words(seed, n):
    return [f"w{random.Random(f'{seed}-{i}').randrange(5000)}" for i in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, x, f"s{i % 3}", None, "extra") for i, x in enumerate(texts)], DOCS)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90}


@pytest.mark.parametrize("block", [128, 8])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    """With small blocks, clusters are cut up and joined again."""
    monkeypatch.setattr(neardup, "BLOCK", block)
    rng, texts = random.Random(1), [None, "", "one", "one", "ONE", "two words"]
    for base in range(4):
        for _ in range(12):
            copy = words(base, 60)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(60)] = "edit"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = neardup.near_duplicates(table(spark, texts), width=2).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == [(len(s), g) for s, g in zip(sets, group)]


def test_shared_passages_are_found_and_cut(spark):
    passage = words("shared", 60)
    edited = passage[:30] + ["edit"] + passage[31:]
    texts = [None, "", " ".join(words(1, 80) + passage), " ".join(words(2, 50) + edited + words(3, 50)), " ".join(words(4, 90))]
    docs = table(spark, texts)
    found = passages.shared_passages(docs)
    assert [(r["doc_id"], r["other_id"], r["first_word"], r["n_words"]) for r in found.collect()] == [(3, 2, 50, 60)]
    left = {r["doc_id"]: r["text"] for r in passages.without_passages(docs, found).collect()}
    assert left[3].split() == words(2, 50) + words(3, 50)
    assert all(left[i] == texts[i] for i in (0, 1, 2, 4))


def found_passages(spark, texts):
    rows = passages.shared_passages(table(spark, [" ".join(text) for text in texts])).collect()
    return sorted((r["doc_id"], r["other_id"], r["first_word"], r["n_words"]) for r in rows)


def test_passages_behind_a_gap_are_found(spark):
    """Also when what comes before the gap is too short to be listed."""
    one, two, short = words("one", 60), words("two", 60), words("short", 30)
    texts = [one + words(1, 20) + two, one + words(2, 20) + two, short + words(3, 20) + one[::-1], short + words(4, 20) + one[::-1]]
    assert found_passages(spark, texts) == [(1, 0, 0, 60), (1, 0, 80, 60), (3, 2, 50, 60)]


def test_parts_of_texts_are_cut_by_words(spark):
    text = [f"{'é' * (k % 3)}{k}" for k in range(100)]
    spaced = passages._spaced(table(spark, [None, "", "  ".join(text), "A b"])).filter("doc_id = 2")
    wanted = [(begin, size) for begin in (0, 1, 31, 32, 33, 64, 95, 96, 99) for size in (1, 40, 200)]
    cut = spaced.join(spark.createDataFrame(wanted, "begin int, size int")).select("begin", "size", passages._part())
    assert {(b, n): part for b, n, part in cut.collect()} == {(b, n): " ".join(text[b : b + n]) for b, n in wanted}
    assert len(spaced.first()["marks"]) == 4


def test_seeds_leave_the_disk_once_they_are_matched(spark):
    runs = Path(run_folder(spark, "any").removeprefix("file:")).parent
    before = {*runs.glob("*")}
    assert len(found_passages(spark, [words(0, 60)] * 2)) == 1
    made = {path.name.rsplit("-", 1)[0] for path in {*runs.glob("*")} - before}
    assert "matches" in made and "seeds" not in made


def test_repeated_passages_are_found_at_each_place(spark):
    passage, lines = words("shared", 60), words("line", 31) * 5
    found = found_passages(spark, [passage + words(1, 9), passage + words(2, 90) + passage, lines, lines, ["la"] * 300, ["la"] * 300])
    assert found[:2] == [(1, 0, 0, 60), (1, 0, 150, 60)]
    for doc, size in ((3, 155), (5, 300)):
        covered = {i for d, other, first, n in found if (d, other) == (doc, doc - 1) for i in range(first, first + n)}
        assert covered == set(range(size))


def test_passages_of_lines_known_from_elsewhere_are_found(spark):
    """Each pair of texts shares lines that earlier texts hold apart."""
    texts, want = [], []
    for k in range(0, 80, 8):
        lines = [words(f"{k}-{i}", n) for i, n in enumerate((30, 30, 16, 16, 16))]
        texts += [lines[0], lines[1], lines[2] + lines[3], lines[3] + lines[4]]
        for part in (lines[:2], lines[2:]):
            want.append((len(texts) + 1, len(texts), 5, sum(map(len, part))))
            texts += [words(f"{k}-{len(texts)}", 5) + sum(part, []) for _ in range(2)]
            texts[-1] = words(f"{k}+{len(texts)}", 5) + texts[-1][5:]
    assert found_passages(spark, texts) == want


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(c, 0.1, (150, 4)) for c in range(-2, 3)])
    points[5] = points[6]
    rows = [(i, [float(x) for x in p], 0) for i, p in enumerate(points)]
    odd = [(1000, None, 0), (1001, [1.0, None, 1.0, 1.0], 0), (1002, [float("nan")] * 4, 0), (1003, [], 0)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = vectors.nearest_vectors(data, data.filter("vec_id % 50 = 0"), k=7).collect()
    whole = np.floor(1024 * points).astype(int)
    want = set()
    for q in range(0, len(points), 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(points)), -scores)) if i != q][:7]
        want |= {(q, k, i, scores[i]) for k, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("spread, share", [(0.05, 0.3), (9.0, 1.0)])
def test_trees_leave_far_vectors_out(spread, share):
    """Clustered vectors are mostly not compared; scattered ones all are, at no cost."""
    rng = np.random.default_rng(8)
    points = np.floor(100 * (3 * rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] + spread * rng.normal(size=(4000, 16))))
    asking, ids = points[::20], np.arange(4000)
    found = vectors.Search(asking, ids[::20], points, ids, 10)
    found.visit(vectors.tree_of(asking.tobytes(), 200), [vectors.tree_of(points.tobytes(), 4000)])
    scores = (asking @ points.T).astype(int)
    scores[np.arange(200), ids[::20]] = np.iinfo(np.int64).min
    assert (found.scores == ~np.sort(~scores, axis=1)[:, :10]).all()
    assert found.compared <= share * scores.size


def test_repeated_vectors_each_take_a_rank(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [0.5]), (1, [0.5]), (2, [0.25])], "vec_id long, embedding array<double>")
    found = vectors.nearest_vectors(rows, rows.filter("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 1, 2]
    assert vectors.nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0


def test_packing_keeps_every_word_and_no_conflict(spark):
    texts = [None, " ", *(" ".join(words(i, n)) for i, n in enumerate([5, 50, 120, 30, 30, 60, 1, 99]))]
    rows = packing.pack_documents(table(spark, texts), capacity=50).collect()
    assert sum(r["n_words"] for r in rows) == sum(len((t or "").split()) for t in texts)
    for r in rows:
        assert r["n_words"] == len(r["text"].split()) <= 50
        assert len({i % 3 for i in r["doc_ids"]}) == len(r["doc_ids"])


def test_clusters_of_their_own_table_pack_the_same(spark):
    """Also where a shard has documents without words only, and one without a cluster."""
    docs = table(spark, [None, " ", *(" ".join(words(i, 30)) for i in range(12))]).withColumn("source", F.lit(None))
    clusters = docs.filter("doc_id != 7").selectExpr("doc_id", "doc_id % 4 AS cluster")
    joined = packing.pack_documents(docs.drop("cluster").join(clusters, "doc_id", "left"), 100, 1)
    apart = packing.pack_documents(docs.drop("cluster"), 100, 1, clusters=clusters)
    assert sorted(apart.collect()) == sorted(joined.collect()) != []
    assert packing.pack_documents(docs.limit(0), clusters=clusters).count() == 0


def test_texts_are_packed_from_where_they_are_stored(spark, scratch):
    table(spark, [" ".join(words(i, 60)) for i in range(4)]).write.parquet(f"{scratch}/documents.parquet")
    read = jobs.packed_sequences(spark, scratch).inputFiles()
    assert any("/documents.parquet/" in file for file in read)


def test_near_copies_are_packed_apart(spark, scratch):
    copy = words("copy", 60)
    texts = [copy, copy[:30] + ["edit"] + copy[31:], words("other", 60)]
    table(spark, [" ".join(text) for text in texts]).write.parquet(f"{scratch}/documents.parquet")
    packed = [set(r["doc_ids"]) for r in jobs.packed_sequences(spark, scratch).collect()]
    assert sorted(map(len, packed)) == [1, 2] and {0, 1} not in packed


def test_best_fit_takes_the_tightest_bin_without_conflict():
    sizes, sources = [60, 50, 40, 30], ["a", "b", "a", "c"]
    assert packing.best_fit(sizes, sources, [None] * 4, 100) == [0, 1, 1, 0]


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_equals_a_plain_search_of_all_bins(seed):
    """Among bins with equal room, the one that has had it for longest is taken."""
    rng, bins, want = random.Random(seed), [], {}
    sizes = [rng.randrange(1, 60) for _ in range(300)]
    sources, clusters = ([rng.choice([None, *range(n)]) for _ in sizes] for n in (6, 40))
    for turn, i in enumerate(sorted(range(300), key=lambda i: -sizes[i])):
        keys = {(name, key[i]) for name, key in (("source", sources), ("cluster", clusters)) if key[i] is not None}
        fits = [b for b in bins if b["room"] >= sizes[i] and not b["keys"] & keys]
        best = min(fits, key=lambda b: (b["room"], b["turn"]), default=None)
        if best is None:
            best = {"room": 100, "keys": set(), "number": len(bins)}
            bins.append(best)
        best |= {"room": best["room"] - sizes[i], "keys": best["keys"] | keys, "turn": turn}
        want[i] = best["number"]
    assert packing.best_fit(sizes, sources, clusters, 100) == [want[i] for i in range(300)]


def test_long_texts_are_cut_by_words():
    text = " \n a b\u2003c  d\te\x1cf g "
    assert packing.pieces(text, 3) == [(3, "a b\u2003c"), (3, "d\te\x1cf"), (1, "g")]
    assert packing.pieces(text, 1)[-1] == (1, "g") and packing.pieces(" ", 3) == []


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    assert neardup.near_duplicates(docs).count() == 0
    assert passages.shared_passages(docs).count() == 0
    assert packing.pack_documents(docs).count() == 0


def test_edited_passages_are_found_at_the_promised_similarity(spark):
    """A fifth of the words replaced, at any places but the ends: the plain word-by-word
    comparison gives exactly 0.8, and nearly all such passages are found whole."""
    rng, texts, want = random.Random(5), [], {}
    for n in (40, 60):
        for k in range(150):
            passage = words(f"{n}-{k}", n)
            edited = list(passage)
            for i in rng.sample(range(1, n - 1), n // 5):
                edited[i] = "edit"
            assert sum(a == b for a, b in zip(passage, edited)) == 0.8 * n
            texts += [words(f"{n}-{k}-a", 30) + passage, words(f"{n}-{k}-b", 25) + edited + words(f"{n}-{k}-c", 30)]
            want[len(texts) - 1] = n
    found = {doc: n for doc, other, first, n in found_passages(spark, texts) if other == doc - 1 and first <= 26}
    for n in (40, 60):
        assert sum(found.get(doc, 0) >= 0.95 * n for doc in want if want[doc] == n) >= 0.9 * 150
