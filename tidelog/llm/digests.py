"""Comparable fingerprints of whole texts.

A digest counts a text's hashed byte triplets in buckets and keeps, for every bucket, only the
quartile of its count, and the text's length on a logarithmic scale. Small edits move few
buckets to another quartile, so the difference of two digests tells how much the texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.words import slices, text_column
from tidelog.session import cut_lineage

#: Buckets of triplets, and text handled at once.
BUCKETS, SLICE = 512, 8 << 20
#: Lengths grow by this factor from one length code to the next; longest difference that counts.
GROWTH, LENGTH_STEPS = 1.1, 16


def triplet_counts(texts: pa.Array) -> np.ndarray:
    """One row of bucket counts for every text."""
    data = texts.cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], dtype=np.int64)[data.offset:data.offset + len(data) + 1]
    content = np.frombuffer(data.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    if len(content) < 3:
        return np.zeros((len(texts), BUCKETS), dtype=np.int64)
    code = content[:-2].astype(np.uint32) << np.uint32(16)
    code |= content[1:-1].astype(np.uint32) << np.uint32(8)
    code |= content[2:]
    code *= np.uint32(0x9E3779B1)
    code >>= np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.zeros((len(texts), BUCKETS), dtype=np.int64)
    bounds = (offsets - offsets[0]).tolist()
    for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if end - start > 2:
            counts[i] = np.bincount(code[start:end - 2], minlength=BUCKETS)
    return counts


def digests(texts: pa.Array) -> np.ndarray:
    """One row for every text: the quartile (0 to 3) of every bucket, then the length code."""
    counts = triplet_counts(texts)
    ranked = np.sort(counts, axis=1)
    quartiles = ranked[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = sum((counts > quartiles[:, [i]]).astype(np.uint8) for i in range(3))
    length = np.round(np.log1p(counts.sum(axis=1)) / np.log(GROWTH)).astype(np.uint8)
    return np.column_stack([codes, length])


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for the largest difference that counts."""
    steps = np.abs(one[:, :-1].astype(np.int16) - other[:, :-1]).sum(axis=1) / (3 * BUCKETS)
    length = np.minimum(np.abs(one[:, -1].astype(np.int16) - other[:, -1]), LENGTH_STEPS) / LENGTH_STEPS
    return 1 - (0.95 * steps + 0.05 * length)


def printed(codes: np.ndarray) -> list[str]:
    """Digests as hexadecimal text: two bits a bucket, then the length code."""
    pairs = codes[:, :-1].reshape(len(codes), -1, 4) @ np.array([64, 16, 4, 1], dtype=np.uint8)
    return [row.tobytes().hex() for row in np.column_stack([pairs.astype(np.uint8), codes[:, -1]])]


def with_tail_replaced(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


FIELDS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> list[pa.Array]:
    """The result columns for texts and the texts that follow them."""
    edited = list(map(with_tail_replaced, texts, following))
    own, changed, after = (digests(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    return [ids, pa.array(map(len, texts), pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
            pa.array(printed(own)), pa.array(printed(changed)),
            pa.array(likeness(own, changed)), pa.array(likeness(own, after))]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Digest every text, the text after an edit, and compare both with each other and the next document.

    One row per input row: ``doc_id``, ``n_chars``, ``fingerprint``; ``edited_fingerprint`` and
    ``edited_sha256`` of the text whose second half is replaced by the start of the next
    document's text, in ascending order of ``doc_id``, the first following the last; and the
    likeness (0 to 1) of the text's digest to the edited text's, ``near_edited``, and to the next
    document's, ``near_next``. Null texts are empty; a null id comes first; rows that repeat an
    id follow in order of their text. Columns besides ``doc_id`` and ``text`` are not read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(field.split()[0] for field in FIELDS.split(", "))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All rows of a range but its last, which waits for the next range's first text."""
        part, last = TaskContext.get().partitionId(), None
        for batch in slices(batches, limit=SLICE):
            ids, texts = batch.column("doc_id"), text_column(batch).to_pylist()
            if last is None:
                yield edge(ids.slice(0, 1), part, texts[0], None)
            else:
                ids, texts = pa.concat_arrays([last[0], ids]), [last[1], *texts]
            last = ids.slice(len(ids) - 1), texts[-1]
            if len(texts) > 1:
                columns = _compared(ids.slice(0, len(ids) - 1), texts[:-1], texts[1:])
                yield pa.RecordBatch.from_arrays(columns + [pa.nulls(len(texts) - 1, t) for t in edge_types], all_names)
        if last is not None:
            yield edge(last[0], part, None, last[1])

    edge_types = [pa.int32(), pa.string(), pa.string()]
    all_names = [*names, "part", "first_text", "last_text"]
    result_types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def edge(ids: pa.Array, part: int, first: str | None, last: str | None) -> pa.RecordBatch:
        values = [pa.array([value], t) for value, t in zip((part, first, last), edge_types)]
        return pa.RecordBatch.from_arrays([ids, *(pa.nulls(1, t) for t in result_types), *values], all_names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = batch.column("last_text").to_pylist(), batch.column("first_text").to_pylist()
            yield pa.RecordBatch.from_arrays(_compared(batch.column("doc_id"), texts, following), names)

    ranges = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    compared = cut_lineage(ranges.mapInArrow(
        compare, f"doc_id {kind}, {FIELDS}, part int, first_text string, last_text string"))
    firsts = compared.where("first_text is not null").select("part", "first_text")
    # One number per range, and no text, passes through the windows' single task.
    order, whole = Window.orderBy("part"), Window.partitionBy()
    after = firsts.select("part").select(
        F.col("part").alias("before"), F.coalesce(F.lead("part").over(order), F.min("part").over(whole)).alias("part"))
    waiting = compared.where("last_text is not null").select("doc_id", F.col("part").alias("before"), "last_text")
    ends = waiting.join(after, "before").join(firsts, "part").select("doc_id", "last_text", "first_text")
    return compared.where("part is null").select(names).union(ends.mapInArrow(finish, f"doc_id {kind}, {FIELDS}"))
