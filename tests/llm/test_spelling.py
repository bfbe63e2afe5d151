"""Spelling variants equal a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from plume.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def variants(spark, words: list[str | None]) -> dict[str, tuple]:
    rows = spark.createDataFrame([(w, 0) for w in words], "word string, id long")
    return {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(rows).collect()}


def test_variants_equal_all_pairs(spark):
    """Few letters, repeated ones and letters beyond ASCII make many near words."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aabé") for _ in range(rng.choice([5, 6, 7, 8]))) for _ in range(150)]
    words = [w for w in words for _ in range(rng.choice([1, 5, 6, 30, 200]))]
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    assert variants(spark, [*words, None]) == by_all_pairs(counts)


def test_chains_and_long_words(spark):
    long = "x" * 40 + "y" * 60
    counts = {"letters": 200, "leters": 30, "leterz": 5, long: 50, long[1:]: 5, long[:-1] + "z": 5, "lonely": 7}
    found = variants(spark, [w for w, n in counts.items() for _ in range(n)])
    assert found == by_all_pairs(counts)
    assert found["leterz"][:2] == ("leters", "letters")


def test_words_of_documents(spark):
    docs = [(1, "Ünder ÀB-c×d\n1x", "w"), (2, None, "w"), (3, "", "w"), (3, "q", "w")]
    words = spelling.document_words(spark.createDataFrame(docs, "doc_id long, text string, word string"))
    assert sorted(tuple(r) for r in words.collect()) == sorted([(1, "Ünder"), (1, "Àb"), (1, "c×d"), (1, "x"), (3, "q")])


def test_no_words(spark):
    assert variants(spark, []) == {}
    assert variants(spark, ["seldom"] * 4) == {}
