"""Text operators on small tables, against plain versions and exact round trips."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from plume.llm import bpe, jobs, language, likelihood, pii, quality, rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FILE = "byte_bpe_50k.json"

# Made up for the test: a null, blanks, repeated rows, repeated words and a long word.
TEXTS = [None, "", " \n\t", "one", "a b c a b c a b c", "a b c a b c a b c", "x" * 5000, "héé 日本 <|endoftext|>\x85 ok", "#1 & 2\n#1 & 2\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def by_id(rows):
    return {r["doc_id"]: r for r in rows.collect()}


def test_tokens_equal_the_tokenizers_library(docs, tokenizer_file):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(tokenizer_file)
    found = by_id(bpe.encode_documents(docs, tokenizer_file, keep_ids=True))
    for i, text in enumerate(TEXTS):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids and found[i]["n_tokens"] == len(ids)
        decoded = known.decode(ids, skip_special_tokens=False)
        assert found[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


@settings(max_examples=300, derandomize=True, deadline=None)
@given(st.text(st.sampled_from("abeinrst é'\n .1日"), max_size=60))
def test_any_text_encodes_exactly(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], FILE)
    with open(path, "rb") as file:
        tool = bpe.codec(file.read())
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids if text else []
    assert tool.encode(text) == ",".join(map(str, ids)) and tool.decode(tool.encode(text)).decode() == text


PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_spans(text):
    """The base kinds by one regular expression each."""
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = (
                True,
                all(int(x) <= 255 for x in m[0].split(".")) if kind == 1 else True,
                14 <= len(digits) <= 19 and pii.luhn(digits),
                10 <= len(digits) <= 15,
            )
            if valid[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


PARTS = ["a", "b.c", "@", ".", " ", "-", "+", "1", "22", "0", "4111111111111111", "255", "1.2.3.4", "x@y.z", "(", "\n"]


@settings(max_examples=1000, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_base_spans_equal_plain_patterns(text):
    assert [s for s in pii.find_spans(text) if s[1] < len(pii.BASE_KINDS)] == plain_spans(text)


def test_cues_and_links_are_found_and_redacted():
    # Addresses and numbers are made up for the test.
    text = "IBAN: GB82 WEST 1234 5698 7654 32, http://ann:secret@host.example/x and mail bo@mail.example"
    assert pii.redact(text) == "IBAN: [ACCOUNT], [LINK] and mail [EMAIL]"
    assert pii.redact("nothing to hide") == "nothing to hide" and pii.redact(None) is None


@pytest.mark.parametrize(
    "text, redacted",
    [
        # Made-up numbers and credentials.
        ("Social Security number: 123-45-6789", "Social Security number: [ACCOUNT]"),
        ("Tax ID 123-45-6789.", "Tax ID [ACCOUNT]."),
        ("PASSPORT NO. X1234567", "PASSPORT NO. [ACCOUNT]"),
        ("Konto-Nr", "Konto-Nr"),
        ("on account 2019-2020 and ssn 2019", "on account 2019-2020 and ssn 2019"),
        ("İ account 12345678", "İ account [ACCOUNT]"),
        ('API_KEY="abcdef0123456789abcdef"', 'API_KEY="[SECRET]"'),
        ("token = 0123456789abcdef and more", "token = [SECRET] and more"),
        ("the token: something-without-numbers", "the token: something-without-numbers"),
    ],
)
def test_labelled_numbers_follow_their_format(text, redacted):
    assert pii.redact(text) == redacted


def test_rule_measures_equal_a_plain_count(docs):
    found = by_id(rules.quality_verdicts(docs))
    for i, text in enumerate(TEXTS):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        want = [len(words), sum(map(len, words)), sum(c in rules.SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(covered)]
        assert list(found[i])[1:6] == want
        assert found[i]["base_failed"] and not found[i]["kept"]


def test_an_untrained_field_knows_no_language(docs):
    assert {(r["lang_pred"], r["score"]) for r in language.identify_languages(docs, None).collect()} == {("und", 0.0)}


def test_languages_and_quality_are_learned(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf001).filter("held_out").join(truth, "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    scored = jobs.document_quality(spark, sf001).filter("held_out").join(labels, "doc_id").toPandas()
    assert (scored["quality"] == scored["predicted"]).mean() > 0.9


def test_quality_without_labels_is_undecided(docs):
    x = quality.document_statistics(docs)
    assert {r["score"] for r in quality.score_quality(x, None).collect()} == {0.5}


def test_lattice_sums_all_segmentations():
    import pyarrow as pa

    pieces = [b" ", b"a", b"b", b"ab", b" a", b" ab"]
    p = np.array([0.3, 0.2, 0.2, 0.1, 0.1, 0.1])

    def total(text):
        return 1.0 if not text else sum(q * total(text[len(x) :]) for x, q in zip(pieces, p) if text.startswith(x))

    words = ["a", "ab", "abab", "b"]
    found = likelihood.word_log_probabilities(likelihood.Lattice(pieces), np.log(p), pa.array(words))
    assert np.allclose(np.exp(found), [total(b" " + w.encode()) for w in words])


def test_long_pieces_are_in_the_lattice():
    import pyarrow as pa

    pieces = [b" ", b"a", b" " + b"a" * 20]
    found = likelihood.word_log_probabilities(likelihood.Lattice(pieces), np.log([0.25, 0.25, 0.5]), pa.array(["a" * 20]))
    assert np.allclose(np.exp(found), [0.5 + 0.25**21])


def test_likelihoods_of_odd_rows(docs):
    pieces = [bytes([b]) for b in range(256)]
    rows = by_id(likelihood.document_likelihoods(docs.withColumn("learns", F.col("doc_id") > 2), pieces))
    assert len(rows) == len(TEXTS) and rows[0]["n_tokens"] == rows[1]["n_tokens"] == 1
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in rows.values())


def test_base_likelihoods_equal_a_plain_count(docs):
    pieces = [bytes([b]) for b in range(256)]
    rows = by_id(likelihood.document_likelihoods(docs.withColumn("learns", F.col("doc_id") != 4), pieces))
    tokens = [[*WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")), None] for text in TEXTS]
    counts = Counter(token for i, own in enumerate(tokens) if i != 4 for token in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        want = len(own), sum(counts[t] > 0 for t in own), total
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == want
        assert rows[i]["base_score"] == pytest.approx(base)


def test_label_probabilities_equal_full_enumeration():
    rng, sizes = np.random.default_rng(4), np.array([3, 1, 5])
    scores, moves = rng.normal(size=(sizes.sum(), 3)), np.exp(rng.normal(size=(3, 3)))
    found, moved = language.Chains(sizes).probabilities(scores, moves)
    want, want_moved = np.zeros_like(found), np.zeros_like(moves)
    for start, size in zip(np.cumsum(sizes) - sizes, sizes):
        ways = list(itertools.product(range(3), repeat=size))
        weights = [
            math.exp(sum(scores[start + i, k] for i, k in enumerate(way)))
            * math.prod(moves[a, b] for a, b in zip(way, way[1:]))
            for way in ways
        ]
        for way, weight in zip(ways, np.array(weights) / sum(weights)):
            for i, k in enumerate(way):
                want[start + i, k] += weight
            for a, b in zip(way, way[1:]):
                want_moved[a, b] += weight
    assert np.allclose(found, want) and np.allclose(moved, want_moved)


def test_a_language_learns_from_whole_documents_of_a_bounded_sample(spark):
    rows = [(i, f"{'red blue ' * 40}{i}", "xx" if i % 5 else "yy") for i in range(500)] + [(900, None, "xx"), (901, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.sample_documents(docs, "lang", 30).toPandas()
    assert found.groupby("label").size().to_dict() == {"xx": 30, "yy": 30}
    texts = {i: text for i, text, _ in rows}
    assert all(texts[r.doc_id] == r.text for r in found.dropna().itertuples())


def test_quality_scores_equal_plain_log_densities(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(80, quality.N_STATISTICS)) * rng.uniform(0.5, 2, quality.N_STATISTICS)
    label = np.arange(80) % 4 == 0
    x[label] += 1
    rows = [(i, [float(v) for v in row], int(k)) for i, (row, k) in enumerate(zip(x, label))]
    data = spark.createDataFrame([*rows, (80, rows[0][1], None)], "doc_id long, x array<double>, label int")
    found = by_id(quality.score_quality(data, quality.fit_discriminant(data, shrinkage=0.2)))
    logs = []
    for own in (x[~label], x[label]):
        spread = np.cov(own.T, bias=True)
        spread = 0.8 * spread + 0.2 * np.trace(spread) / len(spread) * np.eye(len(spread))
        away = x - own.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)
        logs.append(math.log(len(own) / 80) - 0.5 * (np.linalg.slogdet(spread)[1] + distance))
    want = 1 / (1 + np.exp((logs[0] - logs[1]) / x.shape[1]))
    assert np.allclose([found[i]["score"] for i in range(80)], want)


def test_empty_tables_give_no_rows(docs, tokenizer_file):
    none = docs.limit(0)
    field = language.fit_language_field(none.withColumn("lang", F.lit("xx")))
    statistics = quality.document_statistics(none)
    model = quality.fit_discriminant(statistics.withColumn("label", F.lit(1)))
    assert field is None and model is None
    pieces = [bytes([b]) for b in range(256)]
    for found in (
        language.identify_languages(none, field),
        quality.score_quality(statistics, model),
        likelihood.document_likelihoods(none.withColumn("learns", F.lit(True)), pieces),
        pii.find_personal_data(none),
        rules.quality_verdicts(none),
        bpe.encode_documents(none, tokenizer_file),
    ):
        assert found.count() == 0
