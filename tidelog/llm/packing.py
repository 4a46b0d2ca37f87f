"""Packing of whole documents into training sequences of bounded length.

Every task packs the documents it reads: a piece goes into the open sequence that it fills
best, found by one shift of a bitset that is keyed by free space. The number of open
sequences is bounded; when it is exceeded the fullest one closes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidelog.llm.encoding import text_encoder
from tidelog.llm.words import slices, text_column

#: Bytes of text encoded at once.
PART = 4 << 20


class BestFit:
    """Online best fit with a bounded number of open sequences."""

    def __init__(self, length: int, open_limit: int):
        self.length, self.open_limit = length, open_limit
        self.n_open = 0
        self.free = 0  # bit s: an open sequence has room for exactly s more tokens
        self.by_free: dict[int, list[list]] = defaultdict(list)

    def _take(self, free: int) -> list:
        pieces = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.n_open -= 1
        return pieces

    def add(self, size: int, piece: object) -> Iterator[list]:
        """Place a piece of ``size`` tokens; yields the sequences that close."""
        fits = self.free >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            pieces = self._take(free)
        else:
            free, pieces = self.length, []
        pieces.append(piece)
        free -= size
        if free == 0:
            yield pieces
            return
        self.by_free[free].append(pieces)
        self.free |= 1 << free
        self.n_open += 1
        if self.n_open > self.open_limit:
            yield self._take((self.free & -self.free).bit_length() - 1)

    def close(self) -> Iterator[list]:
        while self.free:
            yield self._take((self.free & -self.free).bit_length() - 1)


def cut(size: int, length: int) -> Iterator[tuple[int, int]]:
    """(start, size) of a document's pieces; all but the first are full."""
    start, first = 0, size % length or min(size, length)
    while start < size:
        yield start, first
        start, first = start + first, length


def encoded(encode: Callable, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a batch and where each starts, encoded ``PART`` bytes at a time to save memory."""
    ids, starts = [], [np.zeros(1, np.int64)]
    for part in slices([batch], limit=PART):
        found, own = encode(text_column(part))
        ids.append(found)
        starts.append(starts[-1][-1] + own[1:])
    return np.concatenate(ids), np.concatenate(starts)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 1024,
                   open_limit: int = 16_384) -> DataFrame:
    """Pack the ids of every text, each followed by ``end_id``, into sequences of at most ``length``.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``sequence_id``, ``offset`` (place in the sequence) and ``tokens`` (the ids as
    little-endian unsigned 32-bit integers). Only documents longer than ``length`` are cut, and
    only their first piece may be short. Null and empty texts are the end id alone; repeated
    rows are packed each; columns besides ``doc_id`` and ``text`` are not read.
    ``open_limit`` bounds a task's memory to that many sequences.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins = text_encoder(tokenizer_json), BestFit(length, open_limit)
        sequence = TaskContext.get().partitionId() << 33
        closed: list[list] = []

        def rows() -> pa.RecordBatch:
            nonlocal sequence
            columns = [[] for _ in range(6)]
            for pieces in closed:
                offset = 0
                for doc_id, piece, start, tokens in pieces:
                    for column, value in zip(columns, (doc_id, piece, start, sequence, offset, tokens)):
                        column.append(value)
                    offset += len(tokens) // 4
                sequence += 1
            closed.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (id_type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "sequence_id", "offset", "tokens"])

        id_type = pa.null()
        for batch in slices(batches):
            id_type = batch.schema.field("doc_id").type
            ids, starts = encoded(encode, batch)
            packed = np.insert(ids, starts[1:], end_id).astype("<u4").tobytes()
            starts = (starts + np.arange(len(starts))).tolist()
            pieces = [(size, doc_id, number, at, begin + at)
                      for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), starts, starts[1:])
                      for number, (at, size) in enumerate(cut(end - begin, length))]
            pieces.sort(key=lambda piece: -piece[0])  # long ones first leave the least room unused
            for size, doc_id, number, at, begin in pieces:
                closed.extend(bins.add(size, (doc_id, number, at, packed[4 * begin:4 * (begin + size)])))
            if closed:
                yield rows()
        closed.extend(bins.close())
        if closed:
            yield rows()

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        pack, f"doc_id {kind}, piece int, start long, sequence_id long, offset long, tokens binary")
