"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits, each the majority vote of the same bit in the hashes of a text's
word shingles, so texts that share most shingles differ in few bits. Fingerprints are cut into
blocks. If two of them differ in at most ``d`` bits, at most ``d`` blocks differ, so they agree
in all others: they are compared only with those that agree in some such set of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidelog.llm.components import connected_components
from tidelog.llm.words import slices, text_column
from tidelog.session import cut_lineage

BITS = 64
#: Hashes whose bits are counted at once.
STEP = 1 << 17


def fingerprint(hashes: np.ndarray) -> int:
    """Bits that are set in more than half of the hashes."""
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), STEP):
        bits = np.unpackbits(hashes[start:start + STEP].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(texts: pa.Array, shingle: int, seed: int) -> np.ndarray:
    """Fingerprints of texts over shingles of ``shingle`` lower-case words, repeats included.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    parts = pc.ascii_split_whitespace(pc.utf8_trim(pc.ascii_lower(texts), " \t\n\v\f\r"))
    joined = pc.binary_join(parts, " ")
    sizes = pc.binary_length(parts.flatten()).to_numpy(zero_copy_only=False)
    bounds = parts.offsets.to_numpy()
    bounds = bounds - bounds[0]
    out = np.zeros(len(texts), dtype=np.uint64)
    for i, text in enumerate(joined.cast(pa.binary()).to_pylist()):
        if text:
            ends = np.cumsum(sizes[bounds[i]:bounds[i + 1]] + 1)
            starts = np.concatenate([[0], ends[:-1]])
            last = (ends[shingle - 1:] if len(ends) >= shingle else ends[-1:]) - 1
            hashes = [xxh64_intdigest(text[a:b], seed) for a, b in zip(starts.tolist(), last.tolist())]
            out[i] = fingerprint(np.array(hashes, dtype=np.uint64))
    return out


def block_keys(value: Column, distance: int, agreeing: int = 2) -> Column:
    """Keys of which two fingerprints share one if they differ in at most ``distance`` bits.

    Of ``distance + agreeing`` blocks at least ``agreeing`` are equal; a key holds that many.
    """
    blocks = distance + agreeing
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << cuts[b + 1]) - (1 << cuts[b])) for b in kept) for kept in combinations(range(blocks), agreeing)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    return F.array(*(F.struct(F.lit(i).alias("blocks"), value.bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                     for i, mask in enumerate(signed)))


def link_fingerprints(classes: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of different fingerprints at most ``distance`` bits
    apart, from one row of ``fingerprint`` and ``node`` for each fingerprint."""
    keyed = classes.select("fingerprint", "node", F.explode(block_keys(F.col("fingerprint"), distance)).alias("key"))
    left = keyed.select("key.*", F.col("fingerprint").alias("one"), F.col("node").alias("a"))
    right = keyed.select("key.*", F.col("fingerprint").alias("other"), F.col("node").alias("b"))
    close = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= distance
    return (left.join(right, ["blocks", "bits"]).where((F.col("one") < F.col("other")) & close)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and a
    component is named after its smallest ``doc_id``. Equal fingerprints are one node of the
    graph, however many documents have it. Null, empty and blank texts have fingerprint 0 and
    are linked like others; repeated rows stay; rows with a null id get the component of their
    fingerprint. Columns besides ``doc_id`` (long) and ``text`` are not read.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = fingerprints(text_column(batch), shingle, seed).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    prints = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text")
                         .mapInArrow(compute, "doc_id long, fingerprint long"))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(link_fingerprints(classes.where("node is not null"), distance))
    named = classes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of every component the row with the smallest ``doc_id``.

    Every row has a key of its own here. So rows that lack an id or share one are judged by their own
    text: they go only if another row of their component stays. A row without an id stays only if no
    row of its component has one.
    """
    # The keys must not change between their uses, so the rows are written with them.
    rows = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle, distance)
    given = rows.select("row", F.col("document.doc_id").alias("given"))
    first = F.min(F.struct(F.col("given").isNull().alias("unnamed"), "given", "row")).alias("first")
    kept = given.join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row").groupBy("component_id").agg(first)
    return rows.join(kept.select("first.row"), "row", "left_semi").select("document.*")
