"""Remove byte strings that occur earlier in the corpus, found in suffix arrays.

Every string of ``LENGTH`` bytes is known by its least gram, the part with the least hash, so equal
strings have equal grams. Strings that follow each other mostly share theirs and form one segment. A
gram that occurs once in the corpus has nothing to remove; the segments of the others are dealt out by
their gram, and each shard gets a suffix array. There equal strings are neighbours with at least
``LENGTH`` bytes in common, and all but the first of them are removed.

Texts travel in compressed slices, each many documents long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.suffix_sort import sort_text
from tidelog.llm.words import slices, text_column
from tidelog.session import new_run_dir

#: Bytes of a repeated string, and of the grams in it.
LENGTH, GRAM = 100, 25
#: Bytes of text in a slice, bytes of the corpus for which there is a shard, grams that are counted
#: together, strings of a segment at most.
SLICE, SHARD, COUNTED, SEGMENT = 4 << 20, 6 << 20, 1 << 20, 4_096
#: Documents, and characters of each, that show which grams are common, and the share of them that has such a gram.
SAMPLE, CHARACTERS, COMMON = 1_000, 10_000, 0.01
#: Lower bits of a gram's hash that tell its place.
PLACES = 16
NO_ID = np.iinfo(np.int64).min


class Slice(NamedTuple):
    """Texts one after the other: document ``i`` has the bytes ``starts[i]`` to ``starts[i + 1]``."""

    text: np.ndarray
    starts: np.ndarray
    ids: np.ndarray


def packed_slices(docs: DataFrame) -> DataFrame:
    """All documents as rows of ``slice`` (a number), ``ids``, ``sizes`` in bytes, and compressed ``text``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, compress = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(3).compress
        for batch in slices(batches, limit=SLICE):
            texts = [text.encode() for text in text_column(batch).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column("doc_id")),
                 pa.array([[len(text) for text in texts]]), pa.array([compress(b"".join(texts))])],
                ["slice", "ids", "sizes", "text"])
            number += 1

    return docs.select("doc_id", "text").mapInArrow(pack, f"slice long, ids array<{kind}>, sizes array<long>, text binary")


def unpacked(batch: pa.RecordBatch, row: int) -> Slice:
    ids = batch.column("ids")[row].values.cast(pa.int64()).fill_null(NO_ID).to_numpy()
    text = zstandard.ZstdDecompressor().decompress(batch.column("text")[row].as_py())
    return Slice(np.frombuffer(text, np.uint8), np.append(0, np.cumsum(batch.column("sizes")[row].values.to_numpy())), ids)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th."""
    base = 0x9E3779B97F4A7C15
    power = lambda x: np.cumprod(np.full(size, x, np.uint64))
    return power(base), power(pow(base, -1, 1 << 64))


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place on, with its highest bit free."""
    powers, inverses = _powers(1 << max(16, len(text).bit_length()))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(text * powers[:len(text)], out=sums[1:])
    found = (sums[GRAM:] - sums[:-GRAM]) * inverses[:max(0, len(text) - GRAM + 1)]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return (found ^ found >> np.uint64(32)) >> np.uint64(1)


def common_grams(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of grams that a fair share of a bounded sample of documents has. They only say which
    grams to avoid as names of segments, so that a common line does not bring its surroundings together."""
    sample = docs.where("text is not null").orderBy(F.xxhash64("doc_id"), "doc_id").select(
        F.substring("text", 1, CHARACTERS).alias("text")).limit(SAMPLE).toArrow().column("text").to_pylist()
    grams = [np.unique(gram_hashes(np.frombuffer(text.encode(), np.uint8))) for text in sample if len(text) >= GRAM]
    found, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *grams]), return_counts=True)
    return found[counts >= max(3, COMMON * len(sample))]


class Segments(NamedTuple):
    """Runs of strings with one least gram: ``counts`` strings from ``starts`` on, in document ``docs``.
    A run that may have its gram at two places can also ``repeat`` a string of its own."""

    grams: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    docs: np.ndarray
    repeat: np.ndarray


def segments(part: Slice, common: np.ndarray) -> Segments:
    """All strings of ``LENGTH`` bytes of a slice, none of them across documents."""
    total = len(part.text) - LENGTH + 1
    if total < 1:
        return Segments(np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)), np.empty(0, bool))
    least = gram_hashes(part.text)
    if len(common):
        near = np.zeros(1 << 16, bool)
        near[common >> np.uint64(47)] = True
        maybe = np.flatnonzero(near[least >> np.uint64(47)])
        places = np.minimum(np.searchsorted(common, least[maybe]), len(common) - 1)
        least[maybe[common[places] == least[maybe]]] |= np.uint64(1 << 63)
    # The place of a gram takes the lower bits, so that the first of equal ones is the least.
    place_bits = np.uint64((1 << PLACES) - 1)
    least &= ~place_bits
    least |= np.arange(len(least), dtype=np.uint64) & place_bits
    width = 1
    while width < LENGTH - GRAM + 1:
        step = min(width, LENGTH - GRAM + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    sizes = np.maximum(0, np.diff(part.starts) - LENGTH + 1)
    full = np.flatnonzero(sizes)
    first, last = part.starts[full], part.starts[full] + sizes[full]
    moves = np.flatnonzero(least[1:] != least[:-1]) + 1
    grams = least[np.append(0, moves)] >> np.uint64(PLACES)
    new = grams[1:] != grams[:-1]
    cuts = np.concatenate([moves[new], first, last])
    cuts = np.unique(np.concatenate([cuts, *(np.arange(a, b, SEGMENT) for a, b in zip(first, last) if b - a > SEGMENT)]))
    docs = np.searchsorted(part.starts, cuts, side="right") - 1
    docs = np.minimum(docs, len(sizes) - 1)
    inside = np.flatnonzero(cuts < part.starts[docs] + sizes[docs])
    starts, stops = cuts[inside], cuts[inside + 1]
    moved = np.searchsorted(moves[~new], starts, side="right") < np.searchsorted(moves[~new], stops)
    # Where places start again from 0, a later gram seems to be the first.
    turned = (starts >> PLACES) != ((stops + LENGTH) >> PLACES)
    return Segments(least[starts] >> np.uint64(PLACES), starts, stops - starts, docs[inside], moved | turned)


def _dealt(shards: np.ndarray, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with its places, in ``order``."""
    order = order[np.argsort(shards[order], kind="stable")]
    found, starts = np.unique(shards[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


def repeated_grams(packed: DataFrame, common: np.ndarray, total: int) -> DataFrame:
    """For every ``slice`` the ``grams`` of its segments that other slices have too."""
    parts = np.uint64(total // (LENGTH // 3) // COUNTED + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, number in enumerate(batch.column("slice").to_pylist()):
                grams = np.unique(segments(unpacked(batch, row), common).grams)
                dealt = list(_dealt((grams % parts).astype(np.int64), np.arange(len(grams))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part for part, _ in dealt], pa.int64()), pa.array([number] * len(dealt), pa.int64()),
                     pa.array([grams[places].tobytes() for _, places in dealt], pa.binary())], ["part", "slice", "grams"])

    def answer(asked: pa.Table) -> pa.Table:
        numbers = asked["slice"].to_numpy()
        found = [np.frombuffer(grams, np.uint64) for grams in asked["grams"].to_pylist()]
        grams, counts = np.unique(np.concatenate(found), return_counts=True)
        repeated = grams[counts > 1]
        kept = [own[np.isin(own, repeated, assume_unique=True)].tobytes() for own in found]
        return pa.table({"slice": numbers, "grams": pa.array(kept, pa.binary())})

    asked = packed.mapInArrow(ask, "part long, slice long, grams binary")
    return asked.groupBy("part").applyInArrow(answer, "slice long, grams binary")


#: Of a segment in a shard: its document, slice, first byte in the slice, and number of strings.
PLACE = np.dtype([("doc", "<i8"), ("slice", "<i8"), ("start", "<i8"), ("count", "<i8")])


def candidate_segments(packed: DataFrame, repeated: DataFrame, common: np.ndarray, shards: int) -> DataFrame:
    """The segments whose gram occurs again, with their text, by ``shard``.

    Of segments that a slice repeats only the first goes there. The others stay in a group of the slice's
    own, without ``text``: all their strings occur earlier.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            for row, number in enumerate(batch.column("slice").to_pylist()):
                part, asked = unpacked(batch, row), batch.column("found")[row].as_py() or []
                found = segments(part, common)
                grams, place, counts = np.unique(found.grams, return_inverse=True, return_counts=True)
                again = np.isin(grams, np.frombuffer(b"".join(asked), np.uint64)) | (counts > 1)
                chosen = np.flatnonzero(again[place] | found.repeat)
                chosen = chosen[np.argsort(part.ids[found.docs[chosen]], kind="stable")]
                places = np.empty(len(chosen), PLACE)
                places["doc"], places["slice"] = part.ids[found.docs[chosen]], number
                places["start"], places["count"] = found.starts[chosen], found.counts[chosen]
                whole = part.text.tobytes()
                texts = [whole[a:a + n + LENGTH - 1] for a, n in zip(places["start"].tolist(), places["count"].tolist())]
                first = dict(zip(reversed(texts), range(len(texts) - 1, -1, -1)))
                is_first = np.zeros(len(texts), bool)
                is_first[list(first.values())] = True
                names = ["shard", "places", "text"]
                yield pa.RecordBatch.from_arrays([pa.array([-1 - number]), pa.array([places[~is_first].tobytes()]), pa.nulls(1, pa.binary())], names)
                dealt = list(_dealt((found.grams[chosen] % np.uint64(shards)).astype(np.int64), np.flatnonzero(is_first)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard for shard, _ in dealt], pa.int64()), pa.array([places[p].tobytes() for _, p in dealt], pa.binary()),
                     pa.array([compress(b"".join([texts[i] for i in p.tolist()])) for _, p in dealt], pa.binary())], names)

    found = repeated.groupBy("slice").agg(F.collect_list("grams").alias("found"))
    return packed.join(found, "slice", "left").mapInArrow(choose, "shard long, places binary, text binary")


def repeats_in_shard(places: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """(slice, first byte, end) of runs of strings that occur earlier in the shard. Segments come in the
    order of the corpus."""
    first = dict(zip(reversed(texts), range(len(texts) - 1, -1, -1)))
    kept = np.sort(np.fromiter(first.values(), np.int64, len(first)))
    copies = np.ones(len(texts), bool)
    copies[kept] = False
    own, sizes = places[kept], places["count"][kept] + LENGTH - 1
    order, shared = sort_text(b"".join([texts[i] for i in kept.tolist()]), LENGTH)
    # Equal strings are neighbours; the first in the corpus is the first in the text.
    starts = np.append(0, np.cumsum(sizes))
    is_string = np.zeros(starts[-1] + 1, np.int8)
    np.add.at(is_string, starts[:-1], 1)
    np.add.at(is_string, starts[:-1] + own["count"], -1)
    group = np.cumsum(shared < LENGTH, dtype=np.int32)
    real = np.cumsum(is_string, dtype=np.int8)[order] > 0
    order, group = order[real], group[real]
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order)))) if len(order) else order
    later = np.sort(order[order != least])
    segment = np.searchsorted(starts, later, side="right") - 1
    new = np.flatnonzero((np.diff(later, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
    ends = later[np.append(new[1:], len(later)) - 1] + 1 if len(later) else later
    runs = [own["slice"][segment[new]], own["start"][segment[new]] + later[new] - starts[segment[new]]]
    runs.append(runs[1] + ends - later[new])
    gone = places[copies]
    return np.concatenate([np.column_stack(runs), np.column_stack([gone["slice"], gone["start"], gone["start"] + gone["count"]])])


def removed_runs(candidates: DataFrame) -> DataFrame:
    """By ``slice``, the ``runs`` (first byte and end) of strings that occur earlier."""

    def per_slice(runs: np.ndarray) -> pa.Table:
        dealt = list(_dealt(runs[:, 0], np.arange(len(runs))))
        return pa.table({"slice": pa.array([s for s, _ in dealt], pa.int64()),
                         "runs": pa.array([runs[p, 1:].tobytes() for _, p in dealt], pa.binary())})

    def search(shard: pa.Table) -> pa.Table:
        places, texts = [np.frombuffer(place, PLACE) for place in shard["places"].to_pylist()], []
        if shard["text"].null_count:
            gone = np.concatenate(places)
            return per_slice(np.column_stack([gone["slice"], gone["start"], gone["start"] + gone["count"]]))
        for place, text in zip(places, shard["text"].to_pylist()):
            text, at = zstandard.ZstdDecompressor().decompress(text), 0
            for size in (place["count"] + LENGTH - 1).tolist():
                texts.append(text[at:at + size])
                at += size
        places = np.concatenate(places)
        order = np.lexsort((places["start"], places["slice"], places["doc"]))
        return per_slice(repeats_in_shard(places[order], [texts[i] for i in order.tolist()]))

    return candidates.groupBy("shard").applyInArrow(search, "slice long, runs binary")


def kept_bytes(text: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which bytes stay, given runs of strings to remove: each string covers ``LENGTH`` bytes."""
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, runs[:, 0], 1)
    np.add.at(change, runs[:, 1] + LENGTH - 1, -1)
    return np.cumsum(change)[:-1] == 0


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, and its ``kept`` bytes, with ``n_removed``
    and ``n_spans``, the number of bytes removed and of runs of them.

    A byte goes if a string of ``LENGTH`` bytes over it starts earlier too: in a document with a smaller
    ``doc_id``, or earlier in its own. Strings are looked for in the whole input, not in what is left.
    Null texts are empty; a null id comes first; rows that repeat an id come in the order of the table.
    Columns besides ``doc_id`` (a whole number) and ``text`` are not read.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "repeated-text")
    made = packed_slices(docs)
    made.write.parquet(f"{folder}/slices")
    packed = spark.read.schema(made.schema).parquet(f"{folder}/slices")
    total = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    common = common_grams(docs)
    runs = removed_runs(candidate_segments(packed, repeated_grams(packed, common, total), common, 1 + total // SHARD))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = unpacked(batch, row)
                found = np.frombuffer(b"".join(batch.column("found")[row].as_py() or []), np.int64).reshape(-1, 2)
                stays = kept_bytes(part.text, found)
                sizes, removed, spans, kept = np.diff(part.starts), [], [], []
                for start, stop in zip(part.starts[:-1].tolist(), part.starts[1:].tolist()):
                    own = stays[start:stop]
                    kept.append(part.text[start:stop][own].tobytes())
                    removed.append(stop - start - len(kept[-1]))
                    spans.append(int(np.count_nonzero(own[:-1] & ~own[1:])) + int(stop > start and not own[0]))
                yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, pa.array(sizes), pa.array(removed, pa.int64()),
                                                  pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = runs.groupBy("slice").agg(F.collect_list("runs").alias("found"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return packed.join(found, "slice", "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
