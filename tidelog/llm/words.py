"""Words of whole texts as integer codes, one batch of texts at a time.

A word is a run of anything but ASCII white space. Batches are split and coded by Arrow, so
Python touches each distinct word of a batch once, however often the batch repeats it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; it bounds a worker's memory when documents are long.
SLICE_BYTES = 24 << 20


class Words(NamedTuple):
    """Text ``i`` has the words ``distinct[codes[starts[i]:starts[i + 1]]]``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array


def text_column(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch; a null text is an empty one."""
    texts = batch.column(column)
    return pc.fill_null(texts, "") if texts.null_count else texts


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> Words:
    """The words of every text, in order."""
    parts = pc.ascii_split_whitespace(texts)
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    starts = parts.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:  # leading and trailing white space leaves empty parts
        kept = codes != empty
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        codes = codes[kept]
    return Words(codes, starts, coded.dictionary)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values[starts[i]:starts[i + 1]]`` for every ``i``; 0 where that is empty."""
    total = np.zeros(len(starts) - 1, dtype=values.dtype)
    full = starts[:-1] < starts[1:]
    if full.any():
        total[full] = np.add.reduceat(values, starts[:-1][full])
    return total
