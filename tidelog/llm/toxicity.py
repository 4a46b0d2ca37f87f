"""Toxicity of whole texts by subword embeddings.

A word is the average of the vectors of its character n-grams, a passage the average of its
words, and a linear softmax turns a passage into a probability. Embeddings and softmax are
trained together. Misspelt insults share most n-grams with the words they distort. A text is
as toxic as its worst passage, so one insult counts the same in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.words import Words, slices, split_words, sums, text_column

#: Hash buckets of n-grams, their lengths in bytes, and words in a passage.
BUCKETS, NGRAMS, PASSAGE = 1 << 18, (3, 5, 7), 3
#: Training examples per class, the length from which a text is long, and characters per class:
#: long texts only fill what the others leave.
PER_CLASS, LONG, CHARACTERS = 1_000, 4_000, 4_000_000
#: An n-gram must occur in this many examples: rarer ones tell texts apart, not classes.
EXAMPLES = 10
DIMENSIONS, STEPS, ALL_STEPS, RATE = 4, 50, 20, 0.04
#: Log-odds taken off every score: a clean text that is thrown away costs more than a toxic one kept.
CAUTION = 2.0
#: Bytes of text scored at once where whole documents pass by.
SCORED = 2 << 20
#: Marks around a word, so that n-grams know its start and end.
MARKS = "!-/:-@[-`{-~"


class Grams(NamedTuple):
    """Word ``w`` has the n-gram buckets ``buckets[words == w]``; every word has at least one."""

    buckets: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def word_grams(distinct: pa.Array) -> Grams:
    """Hashed byte n-grams of words between '<' and '>', without surrounding punctuation."""
    trimmed = pc.replace_substring_regex(distinct, f"^[{MARKS}]+|[{MARKS}]+$", "")
    marked = pc.binary_join_element_wise("<", trimmed, ">", "")
    sizes = pc.binary_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(map(str.encode, marked.to_pylist())), dtype=np.uint8).astype(np.uint32)
    word = np.repeat(np.arange(len(sizes)), sizes)
    buckets, words = [], []
    code = data[:0]
    for n in range(1, max(NGRAMS) + 1):
        tail = data[n - 1:]
        code = tail if n == 1 else code[:len(tail)] * np.uint32(0x01000193) ^ tail
        inside = word[:len(tail)] == word[n - 1:]
        if n == 2:  # the words too short for longer ones
            inside &= sizes[word[:len(tail)]] == 2
        if n in (2, *NGRAMS):
            hashed = code[inside] * np.uint32(0x9E3779B1)
            buckets.append((hashed >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64))
            words.append(word[:len(tail)][inside])
    words = np.concatenate(words)
    return Grams(np.concatenate(buckets), words, np.maximum(1, np.bincount(words, minlength=len(sizes))))


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(start of every passage in the codes and the end of the last, first passage of every text
    and the end of the last); a text without words is one empty passage."""
    sizes = np.diff(words.starts)
    counts = np.maximum(1, -(-sizes // PASSAGE))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    return np.append(np.repeat(words.starts[:-1], counts) + within * PASSAGE, words.starts[-1]), firsts


class Model(NamedTuple):
    """``weights[b]``: log-odds that an n-gram of bucket ``b`` adds; ``bias``: those of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        words = split_words(pc.ascii_lower(texts))
        grams = word_grams(words.distinct)
        odds = np.bincount(grams.words, self.weights[grams.buckets], len(grams.counts)) / grams.counts
        starts, firsts = passages(words)
        of_passage = sums(odds[words.codes], starts) / np.maximum(1, np.diff(starts))
        worst = np.maximum.reduceat(of_passage, firsts[:-1]) if len(texts) else np.empty(0)
        return 1 / (1 + np.exp(-np.clip(worst + self.bias, -500, 500)))


def _shared_grams(words: Words, grams: Grams) -> Grams:
    """Without the n-grams whose words occur in fewer than ``EXAMPLES`` texts altogether."""
    text_of = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    in_texts = np.unique(text_of * len(grams.counts) + words.codes) % len(grams.counts)
    texts_of_word = np.bincount(in_texts, minlength=len(grams.counts))
    kept = (np.bincount(grams.buckets, texts_of_word[grams.words], BUCKETS) >= EXAMPLES)[grams.buckets]
    return Grams(grams.buckets[kept], grams.words[kept], grams.counts)


class _Sums:
    """Adds up rows by group: row ``i`` of the values belongs to ``groups[i]``, or is ``rows[i]``."""

    def __init__(self, groups: np.ndarray, n_groups: int, rows: np.ndarray | None = None):
        order = np.argsort(groups, kind="stable")
        self.rows = order if rows is None else rows[order]
        self.filled, self.starts = np.unique(groups[order], return_index=True)
        self.n_groups = n_groups

    def __call__(self, values: np.ndarray) -> np.ndarray:
        total = np.zeros((self.n_groups, values.shape[1]), values.dtype)
        if len(self.filled):
            total[self.filled] = np.add.reduceat(values[self.rows], self.starts, axis=0)
        return total


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> Model:
    """Fit n-gram embeddings and a two-class softmax together.

    At first every passage of a toxic text counts as toxic. After ``ALL_STEPS`` steps only its
    worst one does: most passages of a toxic text are harmless. Without examples of both
    classes the model says 0.
    """
    if len(texts) == 0 or toxic.all() or not toxic.any():
        return Model(np.zeros(BUCKETS), -500.0)
    random = np.random.default_rng(seed)
    words = split_words(pc.ascii_lower(texts))
    used, grams = np.unique(words.codes, return_inverse=True)
    words, grams = Words(grams, words.starts, words.distinct), word_grams(words.distinct.take(pa.array(used)))
    grams = _shared_grams(words, grams)
    buckets, slots = np.unique(grams.buckets, return_inverse=True)
    starts, firsts = passages(words)
    sizes, text_of = np.maximum(1, np.diff(starts)), np.repeat(np.arange(len(texts)), np.diff(firsts))
    passage_of = np.repeat(np.arange(len(sizes)), np.diff(starts))
    per_text = np.diff(firsts)[text_of]
    bad = toxic[text_of]

    grams_to_words = _Sums(grams.words, len(used), slots)
    words_to_grams = _Sums(slots, len(buckets), grams.words)
    words_to_passages = _Sums(passage_of, len(sizes), words.codes)
    passages_to_words = _Sums(words.codes, len(used), passage_of)
    word_size = grams.counts[:, None].astype(np.float32)
    sizes = sizes[:, None].astype(np.float32)
    start = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    parameters = embeddings, softmax, bias = start(len(buckets), DIMENSIONS), start(DIMENSIONS, 2), np.zeros(2, np.float32)
    speeds = [np.zeros_like(p) for p in parameters]
    for step in range(1, STEPS + 1):
        vectors = words_to_passages(grams_to_words(embeddings) / word_size) / sizes
        logits = vectors @ softmax + bias
        odds = logits[:, 1] - logits[:, 0]
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        worst = odds == np.maximum.reduceat(odds, firsts[:-1])[text_of]
        share = 1 / per_text
        if step > ALL_STEPS:
            share = np.where(bad, worst, worst + share)
        share = share / np.where(bad, share[bad].sum(), share[~bad].sum())
        wrong = ((share * (chance - bad))[:, None] * np.array([-1.0, 1.0])).astype(np.float32)
        to_words = passages_to_words(wrong @ softmax.T / sizes) / word_size
        gradients = words_to_grams(to_words), vectors.T @ wrong, wrong.sum(axis=0)
        # One step size for all n-grams: those that many examples share learn first.
        for parameter, gradient, speed in zip(parameters, gradients, speeds):
            speed += 0.2 * (gradient / (np.sqrt((gradient ** 2).mean()) + 1e-12) - speed)
            parameter -= RATE * speed
    weights = np.zeros(BUCKETS)
    weights[buckets] = embeddings @ (softmax[:, 1] - softmax[:, 0])
    return Model(weights, float(bias[1] - bias[0]) - CAUTION)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of up to ``PER_CLASS`` rows of each class, chosen by a hash of their id.

    Only rows that have a text are chosen, long ones last and while all texts of the class have
    at most ``CHARACTERS``; the first is always taken.
    """
    sizes = docs.where(F.col("text").isNotNull()).select("doc_id", F.length("text").alias("size"))
    usable = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").join(sizes, "doc_id")
    chosen = []
    for value in (0, 1):
        total = 0
        for row in (usable.where(F.col("toxic") == value)
                    .orderBy(F.col("size") > LONG, F.xxhash64("doc_id"), "doc_id", "size").limit(PER_CLASS).collect()):
            if not total or total + row["size"] <= CHARACTERS:
                total += row["size"]
                chosen.append((row.doc_id, value, row["size"]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = docs.sparkSession.createDataFrame(sorted(set(chosen)), f"doc_id {kind}, toxic int, size int")
    # At most 2 * PER_CLASS ids: their size is bounded, so the texts need no shuffle.
    texts = docs.select("doc_id", "text", F.length("text").alias("size"))
    rows = texts.join(F.broadcast(ids), ["doc_id", "size"]).orderBy("doc_id", "text").select("text", "toxic").toArrow()
    return rows.column("text").combine_chunks(), rows.column("toxic").to_numpy() == 1


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``score``, the probability that its text is toxic.

    The model learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1) whose documents are in
    ``docs``; the caller leaves out what it must not see. Rows with a null label or id teach
    nothing. A null text scores like an empty one. Columns besides the id and the text are not
    read.
    """
    model = train(*labelled_sample(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(text_column(batch)))],
                                             ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns.

    The model learns as in ``score_toxicity``. Only texts go to the Python workers, and only scores
    come back.
    """
    model = train(*labelled_sample(docs, labels))

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = slices([pa.RecordBatch.from_arrays([batch], ["text"])], limit=SCORED)
            yield pa.array(np.concatenate([np.empty(0), *(model.scores(text_column(part)) for part in parts)]))

    return docs.where(F.arrow_udf(score, "double")("text") < threshold)
