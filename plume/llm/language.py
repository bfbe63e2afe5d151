"""Language identification by a linear-chain conditional random field.

Each word of a text gets a language. A word speaks for a language through its
character n-grams, those at its ends (affixes) apart from inner ones, and through
a lexicon of whole words; learned transitions tie it to its neighbours. The
forward-backward recursion gives every word's probabilities, so a text that
switches between languages is labelled stretch by stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from plume.llm.words import only, split_words, text_slices

UNKNOWN = "und"
SCHEMA = "doc_id long, lang_pred string, score double, n_switches long"
# Documents of each language that the field is fitted on. Their words are strung
# together in chains of STRETCHES stretches of STRETCH_WORDS words.
SAMPLE_DOCS, STRETCHES, STRETCH_WORDS = 100, 4, 24

# Text labelled at once. Each of its words takes several numbers for every language.
LABELLED_BYTES = 2 << 20

BITS = 16
SIZES = (2, 3, 4)
START, END = 2, 3  # bytes that mark a word's ends, so affixes are n-grams with a mark


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, one after the other, and where each word's
    begin: hashed n-grams of the marked word, and the hashed word itself."""
    marked = pc.binary_join_element_wise(chr(START), pc.utf8_lower(words), chr(END), "")
    offsets = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset : marked.offset + len(marked) + 1]
    data = np.frombuffer(marked.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    starts = (offsets[:-1] - offsets[0]).astype(np.int64)
    left = np.repeat((offsets[1:] - offsets[0]), np.diff(offsets)) - np.arange(len(data))
    shift, mix = np.uint64(64 - BITS), np.uint64(0x9E3779B97F4A7C15)
    grams = np.empty((len(data), len(SIZES) + 1), np.int64)
    code = data.copy()
    powers = np.cumprod(np.full(int(np.diff(offsets).max(initial=1)), 0x100000001B3, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(offsets))
    whole = np.add.reduceat((data + np.uint64(1)) * powers[place], starts) if len(starts) else data
    for k in range(1, max(SIZES)):
        code[: len(code) - k] = code[: len(code) - k] * np.uint64(257) + data[k:]
        if k + 1 in SIZES:
            number = ((code + np.uint64(k)) * mix >> shift).astype(np.int64)
            grams[:, SIZES.index(k + 1)] = np.where(left > k, number, -1)
    grams[:, -1] = -1
    grams[starts, -1] = (whole * mix >> shift).astype(np.int64) + (1 << BITS)
    flat = grams.ravel()
    kept = flat >= 0
    counts = np.add.reduceat(kept, starts * grams.shape[1]) if len(starts) else np.zeros(0, int)
    return flat[kept], np.cumsum(counts) - counts


class Chains:
    """Sequences laid out step by step, longest first: the first words of all,
    then the second words, and so on, so that one step handles all sequences."""

    def __init__(self, sizes: np.ndarray):
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        self.active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), "right")
        self.base = np.concatenate([[0], np.cumsum(self.active)])
        starts = np.empty(len(sizes), np.int64)
        rank = np.empty(len(sizes), np.int64)
        rank[order] = np.arange(len(sizes))
        total = np.zeros(len(sizes) + 1, np.int64)
        by_row = np.empty(len(sizes), np.int64)
        by_row[order] = sizes
        np.cumsum(by_row, out=total[1:])
        starts[:] = total[:-1]
        self.rows = np.repeat(np.arange(len(sizes)), by_row)
        # Where each word, in reading order, lies in the layout.
        self.at = self.base[np.arange(total[-1]) - np.repeat(starts, by_row)] + rank[self.rows]

    def probabilities(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's label probabilities, in reading order, and the expected
        number of moves between labels, by the forward-backward recursion."""
        weight = np.empty_like(scores)
        weight[self.at] = np.exp(scores - scores.max(axis=1, keepdims=True))
        ahead, back, base = weight.copy(), np.ones_like(weight), self.base
        moved = np.zeros_like(moves)
        for t, n in enumerate(self.active):
            now = ahead[base[t] : base[t] + n]
            if t:
                now *= ahead[base[t - 1] : base[t - 1] + n] @ moves
            now /= now.sum(axis=1, keepdims=True)
        for t in range(len(self.active) - 1, 0, -1):
            n = self.active[t]
            coming = weight[base[t] : base[t] + n] * back[base[t] : base[t] + n]
            before = coming @ moves.T
            here = ahead[base[t - 1] : base[t - 1] + n]
            scale = (here * before).sum(axis=1, keepdims=True)
            moved += (here / scale).T @ coming
            back[base[t - 1] : base[t - 1] + n] = before / scale
        both = ahead * back
        both /= both.sum(axis=1, keepdims=True)
        return both[self.at], moved * moves


@dataclass(frozen=True)
class LanguageField:
    """Learned weights: of each feature for each language, and of each move."""

    languages: tuple[str, ...]
    features: np.ndarray
    moves: np.ndarray

    def scores(self, words: pa.Array) -> np.ndarray:
        numbers, starts = word_features(words)
        return np.add.reduceat(self.features[numbers], starts)


def sample_documents(docs: DataFrame, label: str, size: int = SAMPLE_DOCS) -> DataFrame:
    """``size`` whole documents of each language, those with the smallest hash of their
    id: columns label, rank, doc_id and text. Only ids that can be among them are
    ranked, so a frequent language is no burden; text is read for the chosen ones alone."""
    labelled = docs.select("doc_id", F.col(label).alias("label")).filter(F.col("label").isNotNull())
    labelled = labelled.withColumn("draw", F.xxhash64("doc_id"))
    # One row for each language, as many as the field holds weights for.
    counts = F.broadcast(labelled.groupBy("label").agg(F.count("*").alias("n")))
    low = (F.col("draw") / 2.0**64 + 0.5) * F.col("n") <= 4 * size + 40
    order = Window.partitionBy("label").orderBy("draw", "doc_id")
    ranked = labelled.join(counts, "label").filter(low).withColumn("rank", F.row_number().over(order))
    chosen = ranked.filter(F.col("rank") <= size).select("doc_id", "label", "rank")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "rank", "doc_id", "text")


def fit_language_field(
    docs: DataFrame, label: str = "lang", rounds: int = 60, sample_docs: int = SAMPLE_DOCS
) -> LanguageField | None:
    """Learn from documents whose ``label`` isn't null; None if there are none.

    The field is fitted in the driver's memory on at most ``sample_docs`` documents of
    each language, with all their words (see ``sample_documents``). Stretches of them are
    strung together in an order that mixes languages, which teaches the transitions how
    texts switch."""
    rows = sample_documents(docs, label, sample_docs).toPandas().sort_values(["rank", "label", "doc_id"])
    languages = tuple(sorted(rows["label"].unique()))
    sizes, flat = split_words(pa.array(rows["text"], pa.string()), lower=False)
    if not len(flat):
        return None
    words = flat.dictionary_encode()
    doc = np.repeat(np.arange(len(sizes)), sizes)
    part = (np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // STRETCH_WORDS
    # The first stretches of the first document of each language, then their second ones.
    order = np.lexsort((doc, part, rows["rank"].to_numpy()[doc]))
    word, doc, part = words.indices.to_numpy()[order], doc[order], part[order]
    truth = np.searchsorted(languages, rows["label"])[doc]
    stretch = np.cumsum(np.append(0, (np.diff(doc) != 0) | (np.diff(part) != 0)))
    numbers, starts = word_features(words.dictionary)
    features_of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(numbers))))
    chains, n = Chains(np.bincount(stretch // STRETCHES)), len(languages)
    follows = np.flatnonzero(np.diff(chains.rows) == 0)
    seen_moves = np.zeros((n, n))
    np.add.at(seen_moves, (truth[follows], truth[follows + 1]), 1)
    weights, moves = np.zeros((2 << BITS, n)), np.zeros((n, n))
    past, past_moves = np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)
    for _ in range(rounds):  # gradient ascent with a step of its own for each weight
        scores = np.add.reduceat(weights[numbers], starts)[word]
        found, moved = chains.probabilities(scores, np.exp(moves))
        found = -found
        found[np.arange(len(truth)), truth] += 1
        by_word = np.stack([np.bincount(word, found[:, k], len(starts)) for k in range(n)], 1)
        slope = np.stack([np.bincount(numbers, by_word[features_of, k], 2 << BITS) for k in range(n)], 1)
        slope -= 0.5 * weights
        past += slope**2
        weights += 0.2 * slope / np.sqrt(past)
        slope = seen_moves - moved - 0.5 * moves
        past_moves += slope**2
        moves += 0.2 * slope / np.sqrt(past_moves)
    return LanguageField(languages, weights.astype(np.float32), np.exp(moves).astype(np.float32))


def label_texts(batches: Iterator[pa.RecordBatch], field: LanguageField | None) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`identify_languages` for batches of ``doc_id`` and ``text``."""
    for batch in text_slices(batches, max_bytes=LABELLED_BYTES):
        n = batch.num_rows
        best, score, switches = np.full(n, -1), np.zeros(n), np.zeros(n, np.int64)
        sizes, flat = split_words(batch["text"], lower=False)
        if field and len(flat):
            words = flat.dictionary_encode()
            lettered = pc.match_substring_regex(words.dictionary, r"\pL").to_numpy(zero_copy_only=False)
            word = words.indices.to_numpy()
            full = np.flatnonzero(sizes)
            chains = Chains(sizes[full])
            found, _ = chains.probabilities(field.scores(words.dictionary)[word], field.moves)
            told = np.where(lettered[word], 1.0, 0.0)
            share = np.stack([np.bincount(chains.rows, told * p, len(full)) for p in found.T], 1)
            total = np.bincount(chains.rows, told, len(full))
            best[full] = np.where(total > 0, share.argmax(axis=1), -1)
            score[full] = np.minimum(share.max(axis=1) / np.maximum(total, 1), 1)
            label = found.argmax(axis=1)
            change = (label[1:] != label[:-1]) & (chains.rows[1:] == chains.rows[:-1])
            switches[full] = np.bincount(chains.rows[1:][change], minlength=len(full))
        names = np.array([*(field.languages if field else ()), UNKNOWN], object)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(names[best], pa.string()),
                "score": score,
                "n_switches": switches,
            }
        )


def identify_languages(docs: DataFrame, field: LanguageField | None) -> DataFrame:
    """The language of every whole text, a row each.

    Columns: doc_id; lang_pred, the language with the largest share of the words'
    probabilities; score, that share; n_switches, how often the language changes
    from one word to the next. A text that is null or has no letter, and every
    text if ``field`` is None, is ``und`` with score 0. Ties go to the language
    that sorts first.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from label_texts(batches, model.value)

    return only(docs, "doc_id", "text").mapInArrow(identify, SCHEMA)
