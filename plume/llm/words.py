"""Words and text batches, shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

# Text handled at once by one task, so memory does not depend on row sizes.
SLICE_BYTES = 8 << 20


def bucket(doc_id: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable split."""
    return F.crc32(F.col(doc_id).cast("string")) % modulus


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
    """How many words each text has, and all words in order. Null has none.
    ``lower`` turns A-Z, and no other letter, to lower case."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    rows = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    counts = np.bincount(rows[full.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return counts, flat.filter(full)


def only(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns, whatever else ``docs`` holds."""
    return docs.select(*[F.col(f"`{name}`") for name in names])
