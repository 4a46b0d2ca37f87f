"""Aggregates over all time, keyed by the record key.

All of them are order-independent, so Spark computes partial aggregates in every
map task and only one small row per key and task crosses the shuffle; a key that
holds a third of the log costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.payloads import low_32_bits
from tidelog.functions.times import millis_to_iso


def count_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Records per non-null key: ``(key, count)``. Works on streams in update mode."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("count"))


def balance_aggregates(df: DataFrame, key: str = "key", amount: str = "amount",
                       time: str = "time") -> DataFrame:
    """Per key: ``count``, ``balance`` (sum of amounts, BIGINT) and ``time_ms``, the greatest
    transaction time in epoch milliseconds, never before the epoch.

    Starting from count 0, balance 0 and the epoch, each transaction adds one, adds its
    amount and keeps the later time; the result does not depend on record order.
    Works on streams in update mode.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("count"),
                 F.sum(F.col(amount).cast("bigint")).alias("balance"),
                 F.greatest(F.max(F.unix_millis(F.col(time))), F.lit(0).cast("bigint")).alias("time_ms")))


def format_balances(agg: DataFrame, key: str = "key") -> DataFrame:
    """``(key, count, balance, time)`` with time as ISO-8601 text."""
    return agg.select(key, F.col("count").cast("bigint").alias("count"),
                      F.col("balance").cast("bigint").alias("balance"),
                      millis_to_iso(F.col("time_ms")).alias("time"))


def wrapped_balances(df: DataFrame, key: str = "key", amount: str = "amount",
                     time: str = "time") -> DataFrame:
    """Balances with 32-bit wrapping count and balance, as INT.

    Addition modulo 2^32 is associative and commutative, so the log-order fold equals
    an exact sum reduced to its low 32 bits, which runs as an ordinary aggregate.
    Amounts must already be wrapped to INT.
    """
    agg = (df.where(F.col(key).isNotNull())
           .groupBy(key)
           .agg(F.count("*").alias("n"),
                F.sum(F.col(amount).cast("decimal(38,0)")).alias("s"),
                F.greatest(F.max(F.unix_millis(F.col(time))), F.lit(0).cast("bigint")).alias("time_ms")))
    return agg.select(key,
                      low_32_bits(F.col("n").cast("decimal(38,0)")).alias("count"),
                      low_32_bits(F.col("s")).alias("balance"),
                      millis_to_iso(F.col("time_ms")).alias("time"))


def fold_by_key(df: DataFrame, key: str, order: list[str], zero: tuple,
                step: Callable[[tuple, dict[str, Any]], tuple], state_schema: str,
                combine: Callable[[tuple, tuple], tuple] | None = None,
                bucket: Column | None = None) -> DataFrame:
    """Fold each key's records in ``order`` with a Python step function.

    For folds that built-in aggregates cannot express. ``zero`` is the initial state,
    ``step(state, row) -> state`` with ``row`` a dict of the input columns, and
    ``state_schema`` the DDL of the state fields; the result is ``key`` plus the state.

    Records are hash-partitioned by key and sorted within each partition, and every
    task streams through its sorted rows in Arrow batches holding one state at a time,
    so memory stays bounded whatever the size of a key. A sequential fold puts all of
    a key's records in one task; when the fold is associative, pass ``combine`` and a
    ``bucket`` (see ``tidelog.operators.running``): chunks of a key are then folded in
    parallel and their states combined in order.
    """
    state_fields = [f.strip().split()[0] for f in state_schema.split(",")]
    out_schema = f"{key} {dict(df.dtypes)[key]}, " + state_schema

    def fold_sorted(group_cols: list[str], fold_rows: Callable[[tuple, dict], tuple]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            current, state, out = None, None, []
            for pdf in batches:
                for row in pdf.to_dict("records"):
                    k = tuple(row[c] for c in group_cols)
                    if k != current:
                        if current is not None:
                            out.append((*current, *state))
                        current, state = k, zero
                    state = fold_rows(state, row)
                if len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=[*group_cols, *state_fields])
                    out = []
            if current is not None:
                out.append((*current, *state))
            if out:
                yield pd.DataFrame(out, columns=[*group_cols, *state_fields])
        return run

    if combine is None or bucket is None:
        return (df.repartition(key).sortWithinPartitions(key, *order)
                .mapInPandas(fold_sorted([key], step), out_schema))

    # Chunks are folded in parallel, each from ``zero``; then every key's chunk states
    # are combined in chunk order. ``bucket`` must be a BIGINT that rises along ``order``.
    chunk_schema = out_schema + ", __chunk bigint"
    partial = (df.withColumn("__chunk", bucket.cast("bigint"))
               .repartition(key, "__chunk").sortWithinPartitions(key, "__chunk", *order)
               .mapInPandas(fold_sorted([key, "__chunk"], step), chunk_schema))

    def merge(state, row):
        return combine(state, tuple(row[f] for f in state_fields))

    return (partial.repartition(key).sortWithinPartitions(key, "__chunk")
            .mapInPandas(fold_sorted([key], merge), out_schema))

