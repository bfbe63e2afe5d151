"""Spelling variants: words one letter apart, found through permuterm rotations.

A word with a closing mark is written as a ring: ``b$a`` holds the word ``ab`` as
seen from behind its gap. All words that fill one gap with one letter, and the word
that leaves it empty, share this rotation, so sorting the rotations brings words
together that differ by one replaced, inserted or deleted letter. A gap has at most
one word for each letter, so no group grows with the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from plume.llm.tables import staged

MARK = "$"
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rotations of longer words are kept as digests, so rows stay short.
WRITTEN_OUT = 64


def ascii_lower(word: Column) -> Column:
    """A-Z, and no other letter, in lower case."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in every whole text, with
    A-Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(F.col("text"), F.lit(LETTERS), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    return words.select("doc_id", ascii_lower(F.col("word")).alias("word"))


def counted_words(words: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word``, its count ``n`` and ``id``, which numbers frequent words first and
    equally frequent ones in code-point order."""
    counts = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    ordered = counts.filter(F.col("n") >= least_count).orderBy(F.desc("n"), "word")
    return staged(ordered.withColumn("id", F.monotonically_increasing_id()), "counted-words")


def rotations(words: DataFrame) -> DataFrame:
    """Every gap that a word fills (``filled``) or leaves empty, as ``gap``.

    Taking either of two equal neighbours out of a word leaves the same shorter
    word, so only the ``first`` letter of a repeat meets it."""
    at, word = F.col("at"), F.col("word")
    places = words.select("id", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    before, after = F.substring(word, F.lit(1), at), F.substring(word, at + 1, F.length(word))
    rest = F.substring(word, at + 2, F.length(word))
    kinds = F.array(
        F.struct(
            F.concat(after, F.lit(MARK), before).alias("gap"), F.lit(False).alias("filled"), F.lit(False).alias("first")
        ),
        F.struct(
            F.concat(rest, F.lit(MARK), before).alias("gap"),
            F.lit(True).alias("filled"),
            ((at == 0) | (F.substring(word, at + 1, F.lit(1)) != F.substring(word, at, F.lit(1)))).alias("first"),
        ),
    )
    # Behind the last letter there is a gap, but no letter to take out.
    seen = places.select("id", F.inline(F.when(at < F.length(word), kinds).otherwise(F.slice(kinds, 1, 1))))
    short = F.length("gap") <= WRITTEN_OUT
    return seen.withColumn("gap", F.when(short, F.col("gap")).otherwise(F.sha2("gap", 256)))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with a near one: ``id``, ``n_near`` and ``best``, the smallest
    id among its near words.

    Each group is scanned in order of ids. A word meets all others that fill the
    gap; the best of these is the first, or the second for the first itself."""
    gap = Window.partitionBy("gap")
    scan = gap.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled, first = F.col("filled"), F.col("first")
    filler = F.when(filled, F.col("id"))
    groups = rotations(words).select(
        "id",
        "filled",
        "first",
        F.count(filler).over(scan).alias("fillers"),
        F.nth_value(filler, 1, True).over(scan).alias("best"),
        F.nth_value(filler, 2, True).over(scan).alias("next"),
        F.count(F.when(first, 1)).over(scan).alias("longer"),
        F.min(F.when(first, F.col("id"))).over(scan).alias("best_longer"),
        F.max(F.when(~filled, F.col("id"))).over(scan).alias("shorter"),
    )
    shorter = F.when(first, F.col("shorter"))
    other = F.when(F.col("id") == F.col("best"), F.col("next")).otherwise(F.col("best"))
    met = groups.select(
        "id",
        F.when(filled, F.col("fillers") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0))
        .otherwise(F.col("longer"))
        .alias("n_near"),
        F.when(filled, F.least(other, shorter)).otherwise(F.col("best_longer")).alias("best"),
    )
    return met.filter("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``, the end of the way from ``id`` to ``form`` and on.

    Every step leads to a word several times as frequent, so ways are short; each
    round doubles the steps taken."""
    found = staged(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        further = found.select(F.col("id").alias("root"), F.col("root").alias("next"))
        step = found.join(further, "root", "left")
        step = step.select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on"))
        moved = staged(step, "forms")
        found = moved.select("id", "root")
        if moved.filter("on").isEmpty():
            return found


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group rare spellings with the frequent word they stand for.

    ``words`` has one row for each occurrence, in ``word``. Words of fewer than
    ``least_length`` letters or ``least_count`` occurrences take no part. Two words
    are near when one inserted, deleted or replaced letter tells them apart.

    Returns one row per word: ``word``; ``form``, its most frequent near word (the
    first in code-point order of several) if that is at least ``ratio`` times as
    frequent, else null; ``root``, the end of the chain of forms, or the word itself;
    ``n``, ``n_near`` and ``form_n``, the counts of occurrences, near words and the
    form's occurrences. Null words are left out; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or chains of forms could run in circles")
    counted = counted_words(words, least_length, least_count)
    best = counted.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = counted.select("id", "n").join(near_words(counted), "id").join(best, "best")
    taken = F.col("form_n") >= ratio * F.col("n")
    near = near.select("id", "n_near", *[F.when(taken, F.col(c)).alias(c) for c in ("best", "form", "form_n")])
    near = staged(near, "near-words")
    roots = last_forms(near.filter("best IS NOT NULL").select("id", F.col("best").alias("form")))
    named = roots.join(counted.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    found = counted.join(near, "id", "left").join(named.select("id", "root_word"), "id", "left")
    return found.select(
        "word",
        "form",
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n",
    )
