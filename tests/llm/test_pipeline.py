"""The corpus pipeline on a small table that has something for each stage."""

from __future__ import annotations

import random

import corpus_pipeline

# Made up for the test: two languages of invented words, and an invented address.
SOUNDS = {"xx": ["ka", "lo", "mi", "ru"], "yy": ["sch", "ent", "urg", "ost"]}
ADDRESS = "mail nobody@example.org now"


def prose(lang, seed, n):
    rng = random.Random(f"{lang}-{seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(2, 5))) for _ in range(n))


def test_each_stage_takes_effect(spark, scratch):
    rows = [(i, prose(lang, i, 80), lang, f"s{i}") for i, lang in enumerate(["xx", "yy"] * 20)]
    copied, passage = rows[3][1], prose("xx", "passage", 60)
    rows += [
        (100, copied + " ost", "yy", "a"),
        (101, f"{prose('xx', 101, 40)} {passage}", "xx", "b"),
        (102, f"{prose('xx', 102, 40)} {passage} {ADDRESS}", "xx", "c"),
        (103, "12 34 56", None, "d"),
        (104, None, "xx", None),
        (105, "", None, "e"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    texts = " ".join(r["text"] for r in packed)
    assert {i for r in packed for i in r["doc_ids"]} == {*range(40), 101, 102}
    assert texts.count(passage) == 1 and texts.count(copied) == 1
    assert prose("xx", 102, 40) in texts and "nobody@example.org" not in texts


def test_no_documents(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    empty.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
