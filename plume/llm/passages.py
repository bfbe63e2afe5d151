"""Passages that documents share, found by collinear chaining.

Seeds, five words each with gaps between them, that several documents hold are
matched with the first document that holds them, and so are neighbouring seeds whose first holders
differ, taken together. Matches that keep their order in both documents are
chained at the lowest gap cost, with the best chain so far looked up in a Fenwick
tree. Aligning the words around each chain gives the passage, small edits included.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from plume.llm.tables import staged, staged_meanwhile
from plume.llm.words import only, split_words, text_slices

# The words of a seed, as places from its first one: an edit in a gap leaves the seed
# whole, and words so far apart are rarely equal by chance.
SEED = (0, 1, 3, 6, 8)
SPAN = SEED[-1] + 1
# One seed in SHARE is kept by its own hash, whatever stands around it, and so is the
# smallest of CHOICE neighbours: a shared run of SPAN + CHOICE - 1 words has a seed.
SHARE, CHOICE = 3, 12
MIN_WORDS, SIMILARITY = 40, 0.8
GAP_COST, MAX_GAP = 0.1, 64
# Words around a chain that alignment may take in, and how far it looks past an edit.
MARGIN, LOOK = 48, 8
# Every so many words of a text, it is noted where the next one begins.
MARKED = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _thinned(places: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """``places`` without those between two of the same seed in one window: a text
    that says one word over and over has that seed at every place."""
    kept = [0]
    for k in range(1, len(places)):
        around = k + 1 < len(places) and seeds[kept[-1]] == seeds[k] == seeds[k + 1]
        if not around or places[k + 1] - places[kept[-1]] > CHOICE:
            kept.append(k)
    return places[kept]


def _seeds(docs: DataFrame) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, flat = split_words(batch["text"])
            words = flat.dictionary_encode()
            hashed = np.fromiter(map(xxh64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
            hashed = hashed[words.indices.to_numpy()]
            joined = np.zeros(max(0, len(hashed) - SPAN + 1), np.uint64)
            for k in SEED:
                joined = (joined ^ (joined >> np.uint64(29))) * MIX + hashed[k : k + len(joined)]
            joined = (joined ^ (joined >> np.uint64(31))) * MIX
            ids, places, seeds = [], [], []
            for doc_id, start, size in zip(batch["doc_id"].to_pylist(), np.cumsum(sizes) - sizes, sizes):
                own = joined[start : start + size - SPAN + 1] if size >= SPAN else joined[:0]
                if len(own):
                    windows = sliding_window_view(own, min(CHOICE, len(own)))
                    kept = own < np.uint64(2**64 // SHARE)
                    kept[windows.argmin(axis=1) + np.arange(len(windows))] = True
                    place = np.flatnonzero(kept)
                    if (own[place[1:]] == own[place[:-1]]).any():
                        place = _thinned(place, own[place])
                    ids.append(np.full(len(place), doc_id)), places.append(place), seeds.append(own[place])
            if ids:
                columns = [np.concatenate(x) for x in (ids, places, seeds)]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": columns[0], "place": columns[1].astype(np.int32), "seed": columns[2].view(np.int64)}
                )

    return only(docs, "doc_id", "text").mapInArrow(sample, "doc_id long, place int, seed long")


def _first_holders(seeds: DataFrame, label: str) -> DataFrame:
    """Each ``seed`` that several documents hold, at each ``place`` (``x``) but the
    first, with that one: the smallest document (``other``) and its first place (``y``)."""
    first = F.min(F.struct("doc_id", "place")).alias("first")
    shared = seeds.groupBy("seed").agg(first, F.max("doc_id").alias("last")).filter("first.doc_id < last")
    shared = staged(shared.select("seed", "first"), label)
    found = seeds.join(shared, "seed").filter(F.struct("doc_id", "place") > F.col("first"))
    return found.select(
        "doc_id", F.col("first.doc_id").alias("other"), F.col("place").alias("x"), F.col("first.place").alias("y"), "seed"
    )


def _joined_seeds(matches: DataFrame, min_words: int) -> DataFrame:
    """Neighbouring seeds joined into longer ones, up to the length of a passage,
    where their first holders don't hold them side by side: lines that are all known
    from elsewhere can still form a passage that is new as a whole."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["found"]
            doc = np.repeat(batch["doc_id"].to_numpy(), np.diff(lists.offsets.to_numpy()))
            x, seed, other, y = (column.to_numpy() for column in lists.flatten().flatten())
            near = (doc[1:] == doc[:-1]) & (np.diff(x) <= CHOICE)
            parted = (other[1:] != other[:-1]) | (np.diff(y) != np.diff(x))
            key, start, apart = seed.view(np.uint64), np.arange(len(doc)), np.zeros(len(doc), bool)
            for step in range(1, len(doc)):
                on = start + step < len(doc)
                on[on] = near[start[on] + step - 1]
                on[on] = x[start[on] + step] - x[start[on]] + SPAN <= min_words + CHOICE
                start, key, apart = start[on], key[on], apart[on]
                if not len(start):
                    break
                key = (key ^ (key >> np.uint64(29))) * MIX + seed.view(np.uint64)[start + step]
                apart = apart | parted[start + step - 1]
                columns = doc[start[apart]], x[start[apart]], key[apart].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "place", "seed"])

    found = F.sort_array(F.collect_list(F.struct("x", "seed", "other", "y"))).alias("found")
    return matches.groupBy("doc_id").agg(found).mapInArrow(join, "doc_id long, place int, seed long")


class Fenwick:
    """The best entry (a value and who has it) among all places up to a given one."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)

    def add(self, place: int, entry: tuple[float, int]) -> None:
        while place < len(self.best):
            self.best[place] = max(self.best[place], entry)
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while place:
            found = max(found, self.best[place])
            place &= place - 1
        return found


def chain(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of ``matches`` (place in one text, place in the other), in order. A
    match joins the chain that leaves it the highest score: a seed's words less the
    cost of the gap. Each match is in one chain, the best that leads through it."""
    matches = sorted(set(matches))
    others = {y: k for k, y in enumerate(sorted({y for _, y in matches}), 1)}
    tree, befores, scores, waiting = Fenwick(len(others)), [], [], []
    for i, (x, y) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < x:  # only earlier places can come before
            j = waiting.pop(0)
            tree.add(others[matches[j][1]], (scores[j] + GAP_COST * sum(matches[j]), j))
        value, before = tree.up_to(others[y] - 1)
        value -= GAP_COST * (x + y)
        near = before >= 0 and max(x - matches[before][0], y - matches[before][1]) <= MAX_GAP + SPAN
        joins = near and value > 0
        befores.append(before if joins else -1)
        scores.append(SPAN + (value if joins else 0))
        waiting.append(i)
    chains, free = [], [True] * len(matches)
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        found = []
        while i >= 0 and free[i]:
            free[i] = False
            found.append(matches[i])
            i = befores[i]
        if found:
            chains.append(found[::-1])
    return chains


def _chains(matches: DataFrame) -> DataFrame:
    """Chains of each pair of documents, as the places ``xs`` and ``ys`` of their
    matches; a document's matches come together."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, own, rows = None, [], []
        for batch in batches:
            for doc_id, other, x, y in zip(*(column.to_pylist() for column in batch.columns)):
                if (doc_id, other) != pair:
                    rows += [(*pair, *zip(*c)) for c in chain(own)] if pair else []
                    pair, own = (doc_id, other), []
                own.append((x, y))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if pair:
            rows = [(*pair, *zip(*c)) for c in chain(own)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names, types = ["doc_id", "other", "xs", "ys"], [pa.int64()] * 2 + [pa.list_(pa.int32())] * 2
    pairs = matches.select("doc_id", "other", "x", "y").repartition("doc_id", "other")
    schema = "doc_id long, other long, xs array<int>, ys array<int>"
    return pairs.sortWithinPartitions("doc_id", "other").mapInArrow(link, schema)


def _spaced(docs: DataFrame) -> DataFrame:
    """Each text's ``words`` in lower case (A-Z) as UTF-8, with one space between them,
    and ``marks``, the bytes before every ``MARKED``-th word from the first one on."""

    def space(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = pc.ascii_trim_whitespace(pc.ascii_lower(batch["text"]))
            split = pc.ascii_split_whitespace(texts)
            ends = np.cumsum(pc.binary_length(split.flatten()).to_numpy(zero_copy_only=False) + 1)
            begins, marks, at = np.concatenate([[0], ends]), [], 0
            for size in pc.fill_null(pc.list_value_length(split), 0).to_pylist():
                marks.append((begins[at : at + size : MARKED] - begins[at]).astype(np.int32))
                at += size
            words = pc.binary_join(split, " ").cast(pa.binary())
            columns = [batch["doc_id"], words, pa.array(marks, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "words", "marks"])

    return only(docs, "doc_id", "text").mapInArrow(space, "doc_id long, words binary, marks array<int>")


def _part() -> Column:
    """The ``size`` words of a spaced text from word ``begin`` on. The search for their
    start begins at the mark before it, as most texts are cut many times."""
    marked = f"substring(words, marks[begin div {MARKED}] + 1)"
    between = f"octet_length(substring_index(string({marked}), ' ', int(begin % {MARKED}))) + 1"
    start = f"if(begin % {MARKED} = 0, 0, {between})"
    return F.expr(f"substring_index(string(substring({marked}, {start} + 1)), ' ', size)")


Reach = tuple[int, int, int]


def _run(one: list[str], two: list[str]) -> list[Reach]:
    """How far two texts run alike from their start: after each stretch of equal words,
    the words of each text so far and the equal ones. Past an edit they go on at the
    nearest place where two words agree again."""
    i = j = same = 0
    reached = [(0, 0, 0)]
    while True:
        before = i
        while i < len(one) and j < len(two) and one[i] == two[j]:
            i, j = i + 1, j + 1
        if i > before:
            same += i - before
            reached.append((i, j, same))
        if i == len(one) or j == len(two):
            return reached
        alone, last = same, 0
        for k in range(1, LOOK):  # single words between replaced ones may end a passage
            if k - last > 2:
                break
            if one[i + k : i + k + 1] == two[j + k : j + k + 1] != []:
                alone, last = alone + 1, k
                reached.append((i + k + 1, j + k + 1, alone))
        for skip in range(1, 2 * LOOK):
            at = [(d, skip - d) for d in range(skip + 1)] + [(skip, skip)]
            on = next((s for s in at if one[i + s[0] : i + s[0] + 2] == two[j + s[1] : j + s[1] + 2] != []), None)
            if on:
                if on[0] == on[1]:  # single words between replaced ones
                    same += sum(map(str.__eq__, one[i : i + on[0]], two[j : j + on[0]]))
                i, j = i + on[0], j + on[1]
                break
        else:
            return reached


def _widest(ahead: list[Reach], behind: list[Reach], similarity: float) -> tuple[Reach, Reach]:
    """The longest part around a match that is as alike as asked: how far it goes on
    and back. What one side has to spare makes up for the other."""

    def spare(reach: Reach) -> float:
        return 2 * reach[2] - similarity * (reach[0] + reach[1]) + 1e-9

    if spare(ahead[-1]) + spare(behind[-1]) >= 0:
        return ahead[-1], behind[-1]
    # Of two ways back, the shorter one counts only if it has more to spare.
    back: list[tuple[float, Reach]] = []
    for reach in reversed(behind):
        if not back or spare(reach) > back[-1][0]:
            back.append((spare(reach), reach))
    best = ahead[0], behind[0]
    for reach in ahead:
        k = bisect_left(back, -spare(reach), key=lambda entry: entry[0])
        if k < len(back) and reach[0] + back[k][1][0] > best[0][0] + best[1][0]:
            best = reach, back[k][1]
    return best


def _aligned(
    one: list[str], two: list[str], matches: list[tuple[int, int]], min_words: int, similarity: float
) -> Iterator[tuple[int, int, int, float]]:
    """The passages along a chain of ``matches``: first word, words, first word in
    the other text, similarity. Behind each place where the texts stop running alike,
    the next match starts anew."""
    done = stop = 0
    for x, y in matches:
        if x < stop:
            continue
        ahead, behind = _widest(_run(one[x:], two[y:]), _run(one[done:x][::-1], two[:y][::-1]), similarity)
        size, other_size, same = (p + q for p, q in zip(ahead, behind))
        stop = x + ahead[0]
        if size >= min_words:
            yield x - behind[0], size, y - behind[1], 2 * same / (size + other_size)
            done = stop


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document holds too.

    Columns: doc_id, first_word, n_words; other_id, other_first_word, the same
    passage in a document with a smaller id; similarity, the share of equal words,
    at least ``similarity``. Words are compared in lower case (A-Z) and counted from
    0. The first document that holds a passage isn't listed for it. Null, empty and
    short texts share nothing. ``doc_id`` must be unique.

    Passages may overlap. A passage with 20 equal words in a row is always matched. With
    words replaced at random places, at similarity 0.8, about 6 % of 40-word passages are
    missed, half of them for want of a common seed; of those of 60 words, fewer than 1 %.
    """
    with staged_meanwhile(_seeds(docs), "seeds") as seeds:
        matches = staged(_first_holders(seeds, "shared-seeds"), "matches")
    longer = _first_holders(staged(_joined_seeds(matches, min_words), "joined-seeds"), "shared-joined-seeds")
    matches = matches.unionByName(longer).filter("doc_id > other")
    chains = _chains(matches).withColumn("chain", F.monotonically_increasing_id())
    length = F.element_at("xs", -1) - F.element_at("xs", 1)
    chains = staged(chains.filter(length + 2 * MARGIN + SPAN >= min_words), "chains")

    def side(doc: str, places: str, name: str) -> DataFrame:
        begin = F.greatest(F.element_at(places, 1) - MARGIN, F.lit(0))
        size = F.element_at(places, -1) + SPAN + MARGIN - begin
        return chains.select(
            "chain", F.lit(name).alias("side"), F.col(doc).alias("doc_id"), begin.alias("begin"),
            F.col(places).alias("places"), size.alias("size"),
        )

    wanted = side("doc_id", "xs", "one").unionByName(side("other", "ys", "two"))
    cut = _spaced(docs).join(wanted, "doc_id").select(
        "chain", F.struct("side", "doc_id", "begin", "places", _part().alias("words")).alias("part")
    )
    pairs = cut.groupBy("chain").agg(F.sort_array(F.collect_list("part")).alias("parts"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for one, two in batch["parts"].to_pylist():
                a, b = (part["words"].split(" ") for part in (one, two))
                begin, other_begin = one["begin"], two["begin"]
                matches = [(x - begin, y - other_begin) for x, y in zip(one["places"], two["places"])]
                for x, size, y, alike in _aligned(a, b, matches, min_words, similarity):
                    rows.append((one["doc_id"], begin + x, size, two["doc_id"], other_begin + y, alike))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = ["doc_id", "first_word", "n_words", "other_id", "other_first_word", "similarity"]
    schema = ", ".join(f"{n} long" for n in names[:-1]) + ", similarity double"
    return pairs.select("parts").mapInArrow(align, schema)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the same columns, each text without its listed ``passages``
    (doc_id, first_word, n_words). What is left of a text keeps its white space;
    documents of which no word is left go."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first_word", "n_words"))).alias("cuts_"))

    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch["text"].to_pylist()
            for row, cuts in enumerate(batch["cuts_"].to_pylist()):
                if cuts:
                    text, parts, at = texts[row], [], 0
                    places = [m.span() for m in WORD.finditer(text)]
                    for c in cuts:
                        last = places[min(c["first_word"] + c["n_words"], len(places)) - 1][1]
                        parts.append(text[at : max(at, places[c["first_word"]][0])])
                        at = max(at, last)
                    texts[row] = "".join([*parts, text[at:]])
            kept = [not cuts or bool(WORD.search(text)) for text, cuts in zip(texts, batch["cuts_"].to_pylist())]
            columns = [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(kept))

    marked = docs.join(spans.withColumnRenamed("doc_id", "cut_id_"), F.col("doc_id") == F.col("cut_id_"), "left")
    return marked.drop("cut_id_").mapInArrow(cut, docs.schema)
