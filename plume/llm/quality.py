"""Document quality by regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed statistics of a text. Its
covariance is shrunk towards the mean variance, which keeps it invertible, and
its Cholesky factor is kept, so scoring is one triangular product for each class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plume.llm.rules import STOP_WORDS
from plume.llm.words import only, text_slices

STOPS = frozenset(STOP_WORDS)
SHRINKAGE = 0.05

# Byte classes whose shares are statistics.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "shouts": b"!?",
    "marks": b"#*$%&|<>=_~^{}[]\\/+@",
    "breaks": b"\n",
}


def _class_table() -> np.ndarray:
    table = np.zeros(256, np.intp)
    for k, members in enumerate(CLASSES.values(), 1):
        table[list(members)] = k
    return table


def text_statistics(text: str, table: np.ndarray) -> list[float]:
    """Lengths, byte class shares and repetition of a text, on scales on which
    ordinary documents are roughly normal."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(table, np.bincount(data, minlength=256), len(CLASSES) + 1)[1:]
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    triples = max(1, len(words) - 2)
    ratios = [
        *(counts / max(1, len(data))),
        len(set(words)) / n,
        len(set(zip(words, words[1:], words[2:]))) / triples,
        len(set(lines)) / len(lines),
        sum(map(STOPS.__contains__, words)) / n,
    ]
    return [np.log1p(len(words)), len(data) / n / 10, *np.log(0.01 + np.array(ratios))]


N_STATISTICS = 2 + len(CLASSES) + 4


@dataclass(frozen=True)
class Discriminant:
    """For each class, 0 and 1: log prior, mean, inverse Cholesky factor, and the
    log of that factor's determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """0 to 1 by the classes' difference in log density, spread over the
        statistics so that sure cases stay apart; above half, class 1 leads."""
        logs = [
            prior + size - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
            for prior, mean, factor, size in self.classes
        ]
        return 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / x.shape[1], -500, 500)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``x``, the statistics of every whole text; null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _class_table()
        for batch in text_slices(batches):
            x = [text_statistics(text or "", table) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "x": pa.array(x, pa.list_(pa.float64()))})

    return only(docs, "doc_id", "text").mapInArrow(measure, "doc_id long, x array<double>")


def fit_discriminant(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit on all rows of ``labelled`` (``x``, and ``label`` 0 or 1; others don't
    count). Spark adds up sums and products, so the driver gets one row for each
    class. None if a class has no rows."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, N_STATISTICS)
            x = np.hstack([np.ones((len(x), 1)), x])
            label = batch["label"].to_numpy()
            for k in (0, 1):
                sums[k] += x[label == k].T @ x[label == k]
        cells = np.arange(sums[0].size)
        yield pa.RecordBatch.from_pydict(
            {"label": np.repeat([0, 1], len(cells)), "cell": np.tile(cells, 2), "value": sums.ravel()}
        )

    known = labelled.select("x", F.col("label").cast("long").alias("label")).filter(F.col("label").isin(0, 1))
    parts = known.mapInArrow(add_up, "label long, cell long, value double")
    cells = parts.groupBy("label", "cell").agg(F.sum("value").alias("value")).toPandas()
    width, classes = N_STATISTICS + 1, []
    totals = np.zeros((2, width * width))
    totals[cells["label"], cells["cell"]] = cells["value"]
    for total in totals.reshape(2, width, width):
        n = total[0, 0]
        if not n:
            return None
        mean = total[0, 1:] / n
        covariance = total[1:, 1:] / n - np.outer(mean, mean)
        spread = max(np.trace(covariance) / len(mean), 1e-6)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread * np.eye(len(mean)))
        inverse = np.linalg.inv(factor)
        classes.append((np.log(n / totals[:, 0].sum()), mean, inverse, np.log(np.diag(inverse)).sum()))
    return Discriminant(tuple(classes))


def score_quality(statistics: DataFrame, model: Discriminant | None) -> DataFrame:
    """Score (0 to 1) and predicted class (1 from half on) of every row of
    ``document_statistics``. Without a model all score half."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, N_STATISTICS)
            scores = shared.value.scores(x) if shared.value else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
            )

    return statistics.select("doc_id", "x").mapInArrow(score, "doc_id long, score double, predicted int")
