"""Log probabilities of whole texts under models of their own corpus.

Two models share one pass over the words. The unigram model smooths the counts of all words.
The neural model is log-bilinear: the word before predicts a vector, and a word's score is the
product with its own vector plus a bias. It is trained by noise-contrastive estimation on all
word pairs of the corpus.

Its vectors belong to ``CLASSES`` classes, into which a checksum deals all words. The scores are
normalised exactly over the classes, and a word has the share of its class that its count gives
it. So the model is as large for a small corpus as for a huge one, while the counts, which grow
with the corpus, stay in a table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.words import slices, split_words, sums, text_column
from tidelog.session import cut_lineage

#: The token that ends a text; no word is empty. It has class 0 for itself.
END = ""
#: Classes of words, at most 65,536.
CLASSES = 32_768
#: Frequent words whose counts every worker knows; their longest length.
FREQUENT, LONGEST = 200_000, 100
#: Of the neural model: vector length, pairs in a step, noise words for them, step size.
DIMENSIONS, PAIRS, NOISE, RATE = 24, 4_096, 128, 0.08
#: Times that tasks learn and are combined; tokens for a task; pairs that are learnt at least, by
#: repetition if the corpus has fewer.
ROUNDS, TASK_TOKENS, LEAST_PAIRS = 2, 4_000_000, 1_600_000
#: Classes whose vectors are combined at once; contexts added up at once; pairs scored at once.
BLOCK, CONTEXTS, STEP = 2_048, 256, 1 << 16
#: Added to every count, so that unseen words have a probability.
SMOOTHING = 0.5


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts, the end of a text counted as the word ``END``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, _, distinct = split_words(pc.ascii_lower(text_column(batch)))
            counts = np.bincount(codes, minlength=len(distinct))
            used = pa.array(counts > 0)
            yield pa.RecordBatch.from_arrays([distinct.filter(used), pa.array(counts).filter(used)], ["word", "count"])
            yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([len(batch)])], ["word", "count"])

    return docs.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def word_classes(words: pa.Array) -> np.ndarray:
    """The class of every word; `class_column` gives the same."""
    sums = np.fromiter(map(zlib.crc32, words.cast(pa.binary()).to_pylist()), np.int64, len(words))
    return (1 + sums % (CLASSES - 1)).astype(np.uint16)


def class_column(word: Column) -> Column:
    """The class of a word, or of the end of a text."""
    return F.when(word == END, 0).otherwise(1 + F.crc32(word.cast("binary")) % (CLASSES - 1))


def _with_ends(classes: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, the token before each): every text's words and its end, which also comes before its first word."""
    tokens = np.insert(classes, starts[1:], end)
    return tokens, np.concatenate([[end], tokens[:-1]])


class Vectors(NamedTuple):
    """Of every class: its vector as the word before, and as the word that follows.

    The last component is 1 in the former and the class's bias in the latter.
    """

    before: np.ndarray
    after: np.ndarray


def first_vectors(noise: np.ndarray, seed: int = 3) -> Vectors:
    """Small random vectors and log frequencies as biases: nearly the unigram model."""
    random = np.random.default_rng(seed)
    start = lambda last: np.column_stack([random.normal(0, 0.1, (len(noise), DIMENSIONS)), last]).astype(np.float32)
    return Vectors(start(np.ones(len(noise))), start(np.log(noise)))


def _step(parameter: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradients: np.ndarray) -> None:
    """One adaptive step of the parameters in ``rows``, whose gradients add up where a row repeats."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    used, total = ordered[starts], np.add.reduceat(gradients[order], starts, axis=0)
    squared = squares[used] + total ** 2
    squares[used] = squared
    parameter[used] -= RATE * total / np.sqrt(squared)


def _likelihood(scores: np.ndarray) -> np.ndarray:
    """Logistic function of the scores, over the pairs of a step, in place."""
    scores *= 0.5
    np.tanh(scores, out=scores)
    scores += 1
    scores *= 0.5 / PAIRS
    return scores


def learn_pairs(vectors: Vectors, squares: Vectors, noise: np.ndarray, before: np.ndarray, after: np.ndarray,
                random: np.random.Generator) -> None:
    """Noise-contrastive estimation over all pairs (``before``, ``after``) once, in random order.

    It teaches the vectors to tell words that follow a word from words drawn by frequency; the
    pairs of a step share the drawn words.
    """
    order, shares = random.permutation(len(before)), np.cumsum(noise)
    log_noise = np.log(NOISE * noise).astype(np.float32)
    for start in range(0, len(order), PAIRS):
        some = order[start:start + PAIRS]
        context, word = before[some], after[some]
        drawn = np.searchsorted(shares, random.random(NOISE) * shares[-1], side="right")
        drawn = np.minimum(drawn, len(noise) - 1).astype(after.dtype)
        contexts, words, others = vectors.before[context], vectors.after[word], vectors.after[drawn]
        right = np.einsum("pd,pd->p", contexts, words) - log_noise[word]
        wrong = contexts @ others.T
        wrong -= log_noise[drawn]
        right, wrong = _likelihood(right) - 1 / PAIRS, _likelihood(wrong)
        pull = right[:, None] * words + wrong @ others
        pull[:, -1] = 0
        _step(vectors.before, squares.before, context, pull)
        _step(vectors.after, squares.after, np.concatenate([word, drawn]),
              np.concatenate([right[:, None] * contexts, wrong.T @ contexts]))


def log_sums(vectors: Vectors, contexts: slice) -> np.ndarray:
    """Log of the sum of all classes' exponential scores after each context."""
    scores = vectors.before[contexts] @ vectors.after.T
    top = scores.max(axis=1, keepdims=True)
    scores -= top
    return top[:, 0] + np.log(np.exp(scores, out=scores).sum(axis=1, dtype=np.float64))


def train_vectors(docs: DataFrame, noise: np.ndarray, tokens: int) -> tuple[Vectors, np.ndarray]:
    """Vectors learnt from all word pairs of ``docs``, and the log sums of their scores.

    In each round every task goes through the pairs of its texts, starting from the same
    vectors. What it changed is averaged, by how often its texts have the class.
    """
    context, vectors = docs.sparkSession.sparkContext, first_vectors(noise)
    classes, passes = len(noise), -(-LEAST_PAIRS // (ROUNDS * max(1, tokens)))
    # Tasks with few texts would each change little.
    texts = docs.select("text").coalesce(-(-tokens // TASK_TOKENS) or 1)

    def learn(shared, turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = shared.value
            vectors, squares = Vectors(*map(np.copy, start)), Vectors(*(np.full_like(p, 1e-6) for p in start))
            random, seen = np.random.default_rng([turn, TaskContext.get().partitionId()]), np.zeros(classes, np.int64)
            for batch in slices(batches):
                codes, starts, distinct = split_words(pc.ascii_lower(text_column(batch)))
                after, before = _with_ends(word_classes(distinct)[codes], starts, 0)
                seen += np.bincount(after, minlength=classes)
                for _ in range(passes):
                    learn_pairs(vectors, squares, noise, before, after, random)
            change = np.column_stack([p - q for p, q in zip(vectors, start)])
            for block in range(0, classes, BLOCK):
                some = slice(block, block + BLOCK)
                yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([x.tobytes()], pa.binary()) for x in (
                    seen[some], change[some]))], ["block", "seen", "change"])
        return run

    def combine(parts: pa.Table) -> pa.Table:
        block, total, weight = parts["block"][0].as_py(), 0, 0
        for part in parts.select(["seen", "change"]).to_pylist():
            seen = np.frombuffer(part["seen"], np.int64)[:, None]
            total = total + seen * np.frombuffer(part["change"], np.float32).reshape(len(seen), -1)
            weight = weight + seen
        change = (total / np.maximum(1, weight)).astype(np.float32)
        return pa.table({"block": [block], "change": pa.array([change.tobytes()], pa.binary())})

    for turn in range(ROUNDS if tokens else 0):
        shared = context.broadcast(vectors)
        changes = (texts.mapInArrow(learn(shared, turn), "block long, seen binary, change binary")
                   .groupBy("block").applyInArrow(combine, "block long, change binary").toArrow())
        for row in changes.to_pylist():
            change = np.frombuffer(row["change"], np.float32).reshape(-1, 2 * (DIMENSIONS + 1))
            some = slice(row["block"], row["block"] + BLOCK)
            for parameter, part in zip(vectors, np.split(change, 2, axis=1)):
                parameter[some] += part
        shared.destroy()
    shared = context.broadcast(vectors)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch.column("id").to_pylist():
                found = log_sums(shared.value, slice(first, first + CONTEXTS))
                yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([found.tolist()])], ["first", "sums"])

    found = docs.sparkSession.range(0, classes, CONTEXTS).mapInArrow(add_up, "first long, sums array<double>").toArrow()
    shared.destroy()
    return vectors, np.concatenate([row["sums"] for row in sorted(found.to_pylist(), key=lambda row: row["first"])])


def pair_scores(vectors: Vectors, log_sum: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Natural log probability of every class ``after`` given the one before it."""
    out = np.empty(len(before))
    for start in range(0, len(out), STEP):  # the vectors of all pairs at once would be large
        b, a = before[start:start + STEP], after[start:start + STEP]
        out[start:start + STEP] = np.einsum("pd,pd->p", vectors.before[b], vectors.after[a]) - log_sum[b]
    return out


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Score every text by models of the texts for which ``learns`` holds.

    One row per input row: ``doc_id``; ``n_tokens``, its lower-case words and its end;
    ``n_known``, those that occur in training texts; ``train_tokens``; ``base_score``, the log10
    probability under smoothed unigram counts; and ``score``, that under the neural model. Null,
    empty and blank texts consist of the end alone; repeated rows are scored, and learnt, each;
    a null ``learns`` is false. Columns besides ``doc_id``, ``text`` and those of ``learns`` are
    not read. Without training texts all tokens are equally likely.
    """
    training = docs.where(learns).select("text")
    counts = cut_lineage(word_counts(training))
    short = counts.where((F.length("word") <= LONGEST) & (F.col("word") != END))
    frequent = short.orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow().combine_chunks()
    words, known = (frequent.column(c).combine_chunks() if len(frequent) else pa.array([], t)
                    for c, t in (("word", pa.string()), ("count", pa.int64())))
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    dealt = counts.groupBy(class_column(F.col("word")).alias("class")).agg(
        F.sum("count").alias("tokens"), F.count("*").alias("distinct")).toArrow()
    places, tokens, distinct = (dealt.column(c).to_numpy() for c in ("class", "tokens", "distinct"))
    total_tokens, total_distinct = int(tokens.sum()), int(distinct.sum())
    # Every class also holds the words that no training text has, as one.
    mass = np.full(CLASSES, SMOOTHING)
    mass[places] += tokens + SMOOTHING * distinct
    vectors, log_sum = train_vectors(training, mass / mass.sum(), total_tokens)
    shared = docs.sparkSession.sparkContext.broadcast((words, known, vectors, log_sum, np.log10(mass), ends))
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for every text, and one for each of its words that is not frequent."""
        words, known, vectors, log_sum, log_mass, ends = shared.value
        first = TaskContext.get().partitionId() << 33
        smoothed_end = np.log10(ends + SMOOTHING)
        logs = np.append(np.log10(known.to_numpy(zero_copy_only=False) + SMOOTHING), 0.0)
        for batch in slices(batches):
            codes, starts, distinct = split_words(pc.ascii_lower(text_column(batch)))
            places = pc.fill_null(pc.index_in(distinct, value_set=words), len(words)).to_numpy(zero_copy_only=False)
            tokens, before = _with_ends(word_classes(distinct)[codes], starts, 0)
            sizes = np.diff(starts) + 1
            texts = first + np.arange(len(batch))
            is_frequent = places < len(words)
            yield pa.RecordBatch.from_arrays([
                # No word holds a space, so these rows join no count and spread evenly.
                pa.array(texts), pa.array([f" {text}" for text in texts.tolist()]), pa.array(np.zeros(len(batch), np.int64)),
                batch.column("doc_id"), pa.array(sizes),
                pa.array(1 * (ends > 0) + sums(is_frequent[codes].astype(np.int64), starts)),
                pa.array(sums(logs[places][codes], starts) + smoothed_end),
                pa.array(sums(pair_scores(vectors, log_sum, before, tokens) / np.log(10) - log_mass[tokens],
                              starts + np.arange(len(starts))))], names)
            text_of = np.repeat(np.arange(len(batch)), np.diff(starts))
            unknown = ~is_frequent[codes]
            pairs, repeats = np.unique(text_of[unknown] * len(distinct) + codes[unknown], return_counts=True)
            text, word = np.divmod(pairs, max(1, len(distinct)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts[text]), distinct.take(pa.array(word)), pa.array(repeats)]
                + [pa.nulls(len(pairs), t) for t in (batch.schema.field("doc_id").type, *sum_types)], names)
            first += len(batch)

    names = ["row", "word", "repeats", "doc_id", "n_tokens", "n_known", "logs", "neural"]
    sum_types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    parts = rows.mapInArrow(score, f"row long, word string, repeats long, doc_id {kind}, n_tokens long, n_known long, "
                                   "logs double, neural double")
    joined = parts.join(counts, "word", "left")
    count = F.coalesce("count", F.lit(0))
    summed = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(count > 0, F.col("repeats")).otherwise(0))).alias("n_known"),
        F.sum("neural").alias("neural"),
        (F.sum("logs") + F.sum(F.col("repeats") * F.log10(count + SMOOTHING))).alias("logs"))
    whole = float(np.log10(total_tokens + SMOOTHING * (total_distinct + 1)))
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(total_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("logs") + F.col("neural")).alias("score"))
