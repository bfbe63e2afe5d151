"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in expression over the text, so a scan, one projection
and nothing else decides which documents stay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on with as was by be are this from or an at not "
    "le la les de des du et en un une est que qui dans pour par sur au pas avec "
    "der die das und den von zu mit sich des auf ist im dem nicht ein eine als auch "
    "el los las del y que se por con para su al lo como no es una"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; a missing end is open."""

    name: str
    measure: Callable[[dict[str, Column]], Column]
    low: float | None = None
    high: float | None = None

    def fails(self, m: dict[str, Column]) -> Column:
        value, failed = self.measure(m), F.lit(False)
        if self.low is not None:
            failed = failed | (value < self.low)
        if self.high is not None:
            failed = failed | (value > self.high)
        return failed


def _per_word(name: str) -> Callable[[dict[str, Column]], Column]:
    return lambda m: m[name] / F.greatest(m["n_words"], F.lit(1))


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"], low=50),
    Rule("repeats_itself", lambda m: 100 * m["n_repeat_words"] - 50 * m["n_words"], high=0),
)
RULES = (
    Rule("word_length", _per_word("word_chars"), low=2, high=15),
    Rule("symbols", _per_word("n_symbols"), high=0.2),
    Rule("stop_words", _per_word("n_stop_words"), low=0.04),
    Rule("repeated_lines", lambda m: m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice.

    Windows are sorted by hash, so equal ones are neighbours; each repeated
    window then adds the words that the repeated window before it did not."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]).alias("h"), i.alias("i")),
    )

    def covered(ordered: Column) -> Column:
        def same(i: Column, step: int) -> Column:
            return F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, i + step)["h"], F.lit(False))

        repeated = F.filter(ordered, lambda _, i: same(i, 1) | ((i > 0) & same(i, -1)))
        starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
        return _let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    counted = _let(F.sort_array(windows), covered)
    return F.when(F.size(words) >= WINDOW, counted).otherwise(0).cast("long")


def text_measures(text: Column) -> Column:
    """One struct of counts of a text: words, the characters in them, symbols,
    lines with a word, such lines equal to an earlier one, words in repeated
    windows, and stop words. Null counts as the empty text."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.trim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
                _repeat_words(w).alias("n_repeat_words"),
            ),
        ).alias("words"),
        _let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("lines"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
    )


def quality_verdicts(
    docs: DataFrame, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Measures and verdict of every document, one row each.

    Columns: doc_id; n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words; base_failed (any ``base`` rule fails); kept (no rule of
    either table fails); failed_rules (names, in table order). A null or empty
    text has zero counts and fails as too short. Rows are judged one by one:
    repeated rows give repeated verdicts, and other columns are ignored.
    """
    counted = docs.select("doc_id", F.explode(F.array(text_measures(F.col("text")))).alias("m"))
    m = {
        **{n: F.col(f"m.words.{n}") for n in ("n_words", "n_stop_words", "n_repeat_words")},
        **{n: F.col(f"m.lines.{n}") for n in ("n_lines", "n_dup_lines")},
        **{n: F.col(f"m.{n}") for n in ("word_chars", "n_symbols")},
    }

    def failed(table: Sequence[Rule]) -> Column:
        return F.array_compact(F.array(*[F.when(rule.fails(m), F.lit(rule.name)) for rule in table]))

    return counted.select(
        "doc_id",
        *[m[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (F.size(failed(base)) > 0).alias("base_failed"),
        (F.size(failed([*base, *rules])) == 0).alias("kept"),
        failed([*base, *rules]).alias("failed_rules"),
    )
