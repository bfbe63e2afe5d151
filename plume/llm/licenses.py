"""License scans: an exact set-similarity join of text blocks with known notices.

A block is a stretch of a text of twice a notice's length; blocks overlap by half, so
a notice always lies in one whole. A block matches when it holds enough of the
notice's distinct words. Words are ordered by their frequency in all texts, rarest
first, and three filters leave few pairs to compare, without losing one that matches:

* prefix: a match shares one of the notice's rarest words, as only so many may be missing;
* length: a block with too few of the notices' words cannot match;
* position: what follows the first shared word must still hold enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from plume.llm.words import only, split_words, text_slices

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FOUND = "array<struct<label: string, phrase: boolean, first_word: bigint, n_words: int, share: double>>"
FOUND_TYPE = pa.list_(
    pa.struct(
        [
            ("label", pa.string()),
            ("phrase", pa.bool_()),
            ("first_word", pa.int64()),
            ("n_words", pa.int32()),
            ("share", pa.float64()),
        ]
    )
)


@dataclass(frozen=True)
class Notice:
    """Words that show a license. A ``phrase`` must stand word for word; of other
    notices a block needs only most words, in any order."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Notice("mit", "under the mit license", True),
    Notice("apache-2", "apache license version 2", True),
    Notice("cc-by-nc", "cc by nc", True),
)

# Opening sentences of widely used licenses and the lines that refer to them.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
           "compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation"),
    Notice("gpl", "gnu general public license", True),
    Notice("lgpl", "gnu lesser general public license", True),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by", "licensed under a creative commons attribution license"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
    Notice("all-rights-reserved", "all rights reserved", True),
)


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many words each text has, and all words in order, A-Z in lower case."""
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    return split_words(pc.replace_substring_regex(texts, NOT_WORDS, " "), lower=False)


def word_counts(docs: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """How often each of ``words`` occurs in all texts. Each task counts its own."""
    wanted = pa.array(words, pa.string())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words), np.int64)
        for batch in text_slices(batches):
            at = pc.index_in(_words(batch["text"])[1], value_set=wanted).drop_null()
            counts += np.bincount(at.to_numpy(), minlength=len(words))
        yield pa.RecordBatch.from_arrays([wanted, pa.array(counts)], ["word", "n"])

    found = only(docs, "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n")).collect()
    return {**dict.fromkeys(words, 0), **dict(found)}


class NoticeIndex:
    """Notices of about one length, as sets of word ranks (0 is the rarest)."""

    def __init__(self, notices: Sequence[Notice], ranks: dict[str, int], least_share: float):
        self.notices = notices
        self.spelled = [np.array([ranks[w] for w in n.text.split()]) for n in notices]
        self.step = max(len(s) for s in self.spelled)
        sets = [np.unique(s) for s in self.spelled]
        self.sizes = np.array([len(s) for s in sets])
        shares = [1.0 if n.phrase else least_share for n in notices]
        self.needs = np.array([max(1, math.ceil(s * len(x) - 1e-9)) for s, x in zip(shares, sets)])
        self.holds = np.zeros((len(notices), len(ranks)), bool)
        for holds, x in zip(self.holds, sets):
            holds[x] = True
        self.known = self.holds.any(0)
        # For each word, the notices that have it in their prefix, and where.
        prefixes = [(w, t, i) for t, x in enumerate(sets) for i, w in enumerate(x[: len(x) - self.needs[t] + 1])]
        prefixes = np.array(sorted(prefixes), np.int64)
        self.lengths = np.bincount(prefixes[:, 0], minlength=len(ranks))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.notice, self.place = prefixes[:, 1], prefixes[:, 2]

    def blocks(self, rank: np.ndarray, row: np.ndarray, at: np.ndarray, counts: np.ndarray):
        """Matching blocks: row, first word, notice and share of its words.

        ``rank``, ``row`` and ``at`` tell of each known word which it is, and where
        it stands; ``counts`` has the number of words of each row."""
        used = self.known[rank]
        rank, row, at = rank[used], row[used], at[used]
        per_row = counts // self.step + 1
        base = np.cumsum(per_row) - per_row
        block = base[row] + at // self.step
        # A word lies in the block that begins at its own step and in the one before.
        block = np.concatenate([block, (block - 1)[at >= self.step]])
        rank = np.concatenate([rank, rank[at >= self.step]])
        rare = np.zeros(per_row.sum(), bool)
        rare[block[self.lengths[rank] > 0]] = True
        members = np.unique((block * len(self.known) + rank)[rare[block]])
        block, rank = np.divmod(members, len(self.known))
        size, first = np.bincount(block, minlength=len(rare)), np.searchsorted(block, np.arange(len(rare)))
        place = np.arange(len(block)) - first[block]

        member = np.repeat(np.arange(len(rank)), self.lengths[rank])
        nth = np.arange(len(member)) - np.repeat(np.cumsum(self.lengths[rank]) - self.lengths[rank], self.lengths[rank])
        entry = self.starts[rank[member]] + nth
        notice, b = self.notice[entry], block[member]
        left = np.minimum(self.sizes[notice] - self.place[entry], size[b] - place[member])
        passed = (size[b] >= self.needs[notice]) & (left >= self.needs[notice])
        b, notice = np.divmod(np.unique((b * len(self.notices) + notice)[passed]), len(self.notices))

        shared = np.zeros(len(b), np.int64)
        for t in np.unique(notice):
            overlap = np.bincount(block[self.holds[t][rank]], minlength=len(rare))
            shared[notice == t] = overlap[b[notice == t]]
        match = shared >= self.needs[notice]
        b, notice, shared = b[match], notice[match], shared[match]
        row = np.searchsorted(base, b, side="right") - 1
        return row, (b - base[row]) * self.step, notice, shared / self.sizes[notice]

    def places(self, words: np.ndarray, start: np.ndarray, counts: np.ndarray, row, first, t: int):
        """Row and first word of each place in the given blocks where the phrase
        ``t`` stands word for word. ``words`` has the ranks of all words."""
        phrase = self.spelled[t]
        begin, end = start[row] + first, start[row] + np.minimum(first + 2 * self.step, counts[row])
        lengths = np.maximum(end - begin - len(phrase) + 1, 0)
        at = np.repeat(begin - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        for i, word in enumerate(phrase):
            at = at[words[at + i] == word]
        at = np.unique(at)
        row = np.searchsorted(start, at, side="right") - 1
        return row, at - start[row]


def _by_length(notices: Sequence[Notice]) -> list[list[Notice]]:
    """Notices grouped so that none is longer than twice another in its group."""
    groups: dict[int, list[Notice]] = {}
    for notice in notices:
        groups.setdefault(len(notice.text.split()).bit_length(), []).append(notice)
    return list(groups.values())


def license_scans(
    docs: DataFrame, notices: Sequence[Notice] = (*PHRASES, *NOTICES), least_share: float = 0.9
) -> DataFrame:
    """Find every block of every text that holds a license notice.

    Returns one row per document: ``doc_id``, ``n_words`` and ``found``, an array with
    one entry for each match: the notice's ``label``, whether it is a ``phrase``, the
    ``first_word`` (from 0) and number of words ``n_words`` of the stretch, and the
    ``share`` of the notice's distinct words in it. A phrase gives an entry for each
    place where it stands; another notice one for each block with ``least_share`` of
    its words.

    A word is a run of digits, letters or other characters beyond ASCII, with A-Z in
    lower case. A null or empty text has no words and no matches. Rows are read one
    by one, so repeated rows give repeated results; other columns are ignored.
    """
    vocabulary = sorted({word for notice in notices for word in notice.text.split()})
    counts = word_counts(docs, vocabulary)
    vocabulary.sort(key=lambda word: (counts[word], word))
    ranks = {word: rank for rank, word in enumerate(vocabulary)}
    indexes = [NoticeIndex(group, ranks, least_share) for group in _by_length(notices)]
    known = pa.array(vocabulary, pa.string())

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n_words, words = _words(batch["text"])
            words = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
            start = np.cumsum(n_words) - n_words
            hits = np.flatnonzero(words >= 0)
            row = np.repeat(np.arange(len(n_words)), n_words)[hits]
            found: list[list[dict]] = [[] for _ in n_words]
            for index in indexes:
                rows, firsts, which, shares = index.blocks(words[hits], row, hits - start[row], n_words)
                for t in np.unique(which):
                    notice, match = index.notices[t], which == t
                    r, first, share = rows[match], firsts[match], shares[match]
                    length = np.minimum(2 * index.step, n_words[r] - first)
                    if notice.phrase:
                        r, first = index.places(words, start, n_words, r, first, t)
                        length, share = np.full(len(r), len(index.spelled[t])), np.ones(len(r))
                    for i, f, n, s in zip(r.tolist(), first.tolist(), length.tolist(), share.tolist()):
                        found[i].append(dict(label=notice.label, phrase=notice.phrase, first_word=f, n_words=n, share=s))
            columns = [batch["doc_id"], pa.array(n_words), pa.array(found, FOUND_TYPE)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "found"])

    return only(docs, "doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, found {FOUND}"
    )

