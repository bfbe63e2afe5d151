"""License notices equal those found by comparing every block with every notice."""

from __future__ import annotations

import random
import re

from plume.llm.licenses import Notice, license_scans

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, found string, n_words string"
# Made-up notices, all of one length class, so that blocks are 14 words long.
NOTICES = [Notice("a", "w1 w2 w3 w4 w5 w6 w7"), Notice("b", "w3 w9 w9 w4 w8"), Notice("p", "w1 w1 w2 w3", True)]


def plain_matches(text: str | None) -> set[tuple]:
    words, found = WORD.findall((text or "").lower()), set()
    for first in range(0, len(words), 7):
        block = words[first : first + 14]
        for notice in NOTICES:
            spelled = notice.text.split()
            shared = len(set(spelled) & set(block))
            if notice.phrase:
                for i in range(len(block) - len(spelled) + 1):
                    if block[i : i + len(spelled)] == spelled:
                        found.add((notice.label, True, first + i, len(spelled), 1.0))
            elif shared >= 0.7 * len(set(spelled)):
                found.add((notice.label, False, first, len(block), shared / len(set(spelled))))
    return found


def test_matches_equal_all_comparisons(spark):
    rng = random.Random(4)
    texts = [" ".join(f"W{rng.choice([1, 1, 2, 3, rng.randrange(14)])}" for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", " .\n", "w1, w1/w2 (w3)", "w1 w1 w2", "w3"]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], DOCS)
    found = license_scans(docs, NOTICES, least_share=0.7).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        assert row["n_words"] == len(WORD.findall(text or ""))
        assert len(row["found"]) == len({tuple(m) for m in row["found"]})
        assert {tuple(m) for m in row["found"]} == plain_matches(text)


def test_known_licenses(spark):
    texts = {
        "Released under the MIT License.": {"mit"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "This work is licensed under the GNU General Public License, version 3.": {"gpl"},
        "This is licensed under the GNU Lesser General Public License": {"lgpl"},
        "The public has a general license to read the apache stories": set(),
    }
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: {m["label"] for m in r["found"]} for r in license_scans(docs).collect()}
    assert found == dict(enumerate(texts.values()))


def test_no_documents(spark):
    assert license_scans(spark.createDataFrame([], DOCS)).count() == 0
