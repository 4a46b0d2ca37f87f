"""Mixing of document sources to target weights, by whole repeated documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import cut_lineage

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Size up to which the table of sources is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_BYTES = 4 << 20


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Target size of every source, from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take ``weights`` in turn and share the total size
    by weight. No target exceeds ``most`` times its source's size: the excess goes to the other
    sources by weight. Returns ``source``, ``source_size`` and ``target``; sources are few next
    to documents, so their running sums may use one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    whole = Window.partitionBy()
    weighted = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
                .withColumn("cap", most * F.col("source_size")))
    # A source gets its weight times one common level, or its cap if that is less. In order of
    # cap per weight, share what the sources before leave by weight: the shares per weight rise
    # while sources reach their cap and fall from there on, so the common level is the highest.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("source_size").over(whole) - F.coalesce(before, F.lit(0.0))
    share = rest / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("share").over(whole)
    return weighted.withColumn("share", share).select(
        "source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
                seed: int = 42) -> DataFrame:
    """Decide how often the mix repeats each document of ``docs`` (``doc_id``, ``source``, ...).

    A source's rate is its target over its size. Every document is taken floor(rate) times,
    and once more with the probability that is left, decided by a hash of ``doc_id`` and
    ``seed``, so reruns agree. Adds ``size``, ``source_size``, ``target`` and ``copies``,
    replacing columns of these names. Rows that repeat an id share its decision; a null id is
    one id; a null source is a source of its own; a source without words is taken zero times.
    """
    sized = docs.withColumn("size", size)
    targets = cut_lineage(source_targets(sized, weights, most)).withColumnRenamed("source", "__source")
    table_bytes = targets.agg(F.sum(F.coalesce(F.octet_length("__source"), F.lit(0)) + 64)).first()[0] or 0
    if table_bytes <= BROADCAST_BYTES:
        targets = F.broadcast(targets)
    sized = sized.drop("source_size", "target", "copies")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
            .withColumn("copies", copies.cast("int")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of ``mixed`` as often as its ``copies`` say."""
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return mixed.withColumn("__repeat", repeats).drop("__repeat")
