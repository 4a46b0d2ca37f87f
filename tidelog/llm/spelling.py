"""Spelling variants: words of the corpus that differ by one letter from a far more frequent one.

Two words of at most one edit agree in the first or in the second half of the shorter one, so words
are compared with those that share such a half. There they have a bit-sliced index: for every
position and letter the set of words, as bits, that have this letter there. A query goes through
its letters once and keeps, for all words at the same time, the set without an error so far and
the sets with one: those where a letter was replaced, and those with an extra letter, in which
all that follows stands one position later.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.words import slices, text_column
from tidelog.session import cut_lineage

#: Fewest letters and occurrences of a word.
LETTERS, OCCURRENCES = 7, 2
#: How many times as frequent a word's usual form is.
TIMES = 10
#: Of documents' words, one in ``SLIPS`` loses a letter, so that the corpus has known misspellings.
SLIPS = 31
#: Words that are indexed, and that ask, at once. Halves that more words share are dealt out in such blocks.
BLOCK = 8_192


def document_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: runs of at least ``LETTERS`` Latin letters in
    lower case (only A to Z are lowered).

    If ``SLIPS`` divides the checksum of ``<doc_id>:<run>``, the run loses the letter at the
    checksum's place in it. Null and empty texts have no words; a null id reads ``None``.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total: Counter[str] = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), pc.ascii_lower(text_column(batch)).to_pylist()):
                start = zlib.crc32(f"{doc_id}:".encode())
                for word, n in Counter(run.findall(text)).items():
                    checksum = zlib.crc32(word.encode(), start)
                    if checksum % SLIPS == 0:
                        at = checksum % len(word)
                        word = word[:at] + word[at + 1:]
                    total[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                                             ["word", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """For every position and letter the set of words that have it; for both lengths the set of words."""

    def __init__(self, codes: np.ndarray, longer: np.ndarray):
        """``codes`` has a row of letters per word, of which only the ``longer`` words use the last column."""
        self.letters, places = np.unique(codes, return_inverse=True)
        sets = np.packbits(places.reshape(codes.shape).T[:, None, :] == np.arange(len(self.letters) + 1)[:, None], axis=2)
        self.sets, self.longer, self.size = sets, np.packbits(longer), len(codes)

    def one_edit(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query row, word row) of all words that differ from a query, one of the shorter words, in one
        letter or have one letter more."""
        letters = np.searchsorted(self.letters, queries)
        unknown = self.letters[np.minimum(letters, len(self.letters) - 1)] != queries
        letters[unknown] = len(self.letters)  # a letter that no word has
        exact = np.full((len(queries), self.sets.shape[2]), 255, np.uint8)
        replaced, added = np.zeros_like(exact), exact
        for at in range(queries.shape[1] - 1):
            here, later = self.sets[at, letters[:, at]], self.sets[at + 1, letters[:, at]]
            replaced = replaced & here | exact & ~here
            exact = exact & here
            added = added & later | exact
        found = np.where(self.longer, added & self.longer, 0) | replaced & ~self.longer
        return np.nonzero(np.unpackbits(found, axis=1, count=self.size))


def nearest(words: pa.Array, n: np.ndarray, asks: np.ndarray, indexed: np.ndarray, length: int, last: bool
            ) -> pa.RecordBatch | None:
    """Compare the words of one block, which share the first or ``last`` half of ``length`` letters.

    For every word with neighbours: how many it has here, and the most frequent of them, of equally
    frequent ones the first. ``words`` come in order.
    """
    codes = np.array(words.to_pylist(), dtype=f"<U{length + 1}").view(np.uint32).reshape(len(words), length + 1)
    asking, known = np.flatnonzero(asks), np.flatnonzero(indexed)
    longer = codes[:, length] != 0
    query, word = PositionIndex(codes[known], longer[known]).one_edit(codes[asking])
    query, word = asking[query], known[word]
    if last:  # words that share both halves have met by the first
        apart = (codes[query, :length // 2] != codes[word, :length // 2]).any(axis=1)
        query, word = query[apart], word[apart]
    # Words of one length ask each other; a longer one does not ask here.
    back = longer[word]
    query, word = np.concatenate([query, word[back]]), np.concatenate([word, query[back]])
    if not len(query):
        return None
    order = np.lexsort((word, -n[word], query))
    query, word = query[order], word[order]
    found, first, counts = np.unique(query, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(counts), words.take(pa.array(word[first])),
                                       pa.array(n[word[first]])], ["word", "n_near", "near", "near_n"])


def halves(word: Column) -> Column:
    """The halves by which a word can meet others: as the shorter or equally long word of a pair, and
    as the longer one. Each with the shorter one's length."""
    own = F.length(word)

    def both(length: Column, longer: bool) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        return [F.struct(length.alias("length"), F.lit(last).alias("last"), F.lit(longer).alias("longer"), text.alias("half"))
                for last, text in ((False, F.substring(word, F.lit(1), half)), (True, F.right(word, length - half)))]

    return F.array(*both(own, False), *both(own - 1, True))


def near_words(words: DataFrame) -> DataFrame:
    """The words that have others one edit away: ``word``, ``n_near`` (how many), and the most
    frequent of them as ``near`` and ``near_n``. ``words`` has distinct ``word`` with ``n``."""
    keys = ["length", "last", "half"]
    keyed = words.select("word", "n", F.explode(halves(F.col("word"))).alias("key")).select("word", "n", "key.*")
    # Halves that very many words share are cut into blocks, and every two blocks meet in one cell.
    blocks = keyed.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (keyed.join(blocks, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    cell = lambda index, query, indexed, asks: F.struct(index.alias("index"), query.alias("query"),
                                                        indexed.alias("indexed"), asks.alias("asks"))
    known = F.transform(every, lambda other: cell(F.col("own"), other, F.lit(True), ~F.col("longer") & (other == F.col("own"))))
    asking = F.transform(F.filter(every, lambda other: ~F.col("longer") & (other != F.col("own"))),
                         lambda other: cell(other, F.col("own"), F.lit(False), F.lit(True)))
    cells = dealt.select(*keys, "word", "n", F.explode(F.concat(known, asking)).alias("cell")).select(
        "length", "last", F.concat_ws(":", "length", "last", "cell.index", "cell.query", "half").alias("cell"),
        "word", "n", "cell.indexed", "cell.asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            starts = cell_starts(table)
            yield from compare_cells(table, starts[:-1])
            rest = table.slice(starts[-2])
        if rest is not None:
            yield from compare_cells(rest, np.array([0, len(rest)]))

    found = (cells.repartition("cell").sortWithinPartitions("cell", "word")
             .mapInArrow(compare, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")))


def cell_starts(table: pa.Table) -> np.ndarray:
    """Where the rows of each cell start, and the end of the last."""
    cells = table.column("cell").combine_chunks()
    changes = pc.not_equal(cells.slice(1), cells.slice(0, len(cells) - 1)).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(cells)]])


def compare_cells(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Neighbours within every cell of at least two words."""
    words = table.column("word").combine_chunks()
    n, asks, indexed, length, last = (table.column(c).to_numpy() for c in ("n", "asks", "indexed", "length", "last"))
    for start, stop in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if stop - start > 1 and asks[start:stop].any():
            rows = slice(start, stop)
            found = nearest(words.slice(start, stop - start), n[rows], asks[rows], indexed[rows], int(length[start]), bool(last[start]))
            if found is not None:
                yield found


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the spelling variants among ``words`` (distinct ``word`` of at least two letters, with ``n``).

    Adds ``n_near``, the number of words that differ by one inserted, deleted or replaced letter;
    ``form``, the most frequent of them (of equals the first in code-point order) if it is at least
    ``TIMES`` times as frequent, and its ``form_n``; and ``root``, reached by following forms to the last.
    """
    near = near_words(words)
    rows = cut_lineage(words.select("word", "n").join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *(F.when(F.col("near_n") >= TIMES * F.col("n"), F.col(c)).alias(name) for c, name in (("near", "form"), ("near_n", "form_n")))))
    # A form is TIMES as frequent as its variant, which bounds the steps to the last; each round doubles them.
    steps, most = 1, rows.agg(F.max("n")).first()[0] or 1
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while TIMES ** steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        steps *= 2
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
