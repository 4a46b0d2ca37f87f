"""Streams that go on past bad records and keep them in one dead-letter table.

A micro-batch is written twice: its bad records to the dead-letter table, and what its good ones add
to the result. Both go to folders named after the batch and are overwritten when it is replayed, so a
crash between the two writes neither loses a record nor adds one twice. Results are aggregates that
can be combined: each batch leaves its part, and the parts together give the result.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.aggregates import balance_aggregates, format_balances
from tidelog.operators.bad_records import QUARANTINE, bad_records, good_records
from tidelog.plans.bank_balance import checked_transactions
from tidelog.plans.favourite_color import ALLOWED_COLORS, checked_votes
from tidelog.plans.indexing import checked_events
from tidelog.plans.word_count import checked_lines, word_count
from tidelog.session import configure, read_if_present
from tidelog.sources.records import TIME_ORDER, read_record_stream
from tidelog.streaming.copies import drop_copies
from tidelog.streaming.sinks import start

DEAD_LETTER_SCHEMA = "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, reason STRING"
DEAD_LETTER_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason"]


class RunningResult(NamedTuple):
    """A result that grows with a log: ``check`` adds a ``reason`` to bad records, ``part`` reduces good
    ones to what they add, and ``total`` combines all parts."""

    check: Callable[[DataFrame], DataFrame]
    part: Callable[[DataFrame], DataFrame]
    total: Callable[[DataFrame], DataFrame]


def _balance_total(parts: DataFrame) -> DataFrame:
    return format_balances(parts.groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("balance").alias("balance"), F.max("time_ms").alias("time_ms")))


def _color_part(votes: DataFrame) -> DataFrame:
    kept = votes.where(F.col("color").isin(ALLOWED_COLORS))
    last = F.struct(*TIME_ORDER, "color")
    return kept.groupBy("user").agg(F.max(last).alias("last"), F.collect_set("color").alias("named"))


def _color_total(parts: DataFrame) -> DataFrame:
    users = parts.groupBy("user").agg(
        F.max("last").alias("last"), F.array_distinct(F.flatten(F.collect_set("named"))).alias("named"))
    held = users.select(F.explode("named").alias("color"), F.col("last.color").alias("current"))
    return held.groupBy("color").agg(F.count_if(F.col("color") == F.col("current")).alias("count"))


def _document_part(events: DataFrame) -> DataFrame:
    return events.groupBy("id").agg(F.max(F.struct(*TIME_ORDER, F.col("value").alias("doc"))).alias("last"))


WORD_COUNTS = RunningResult(checked_lines, word_count,
                            lambda parts: parts.groupBy("word").agg(F.sum("count").alias("count")))
BALANCES = RunningResult(checked_transactions, balance_aggregates, _balance_total)
COLOR_COUNTS = RunningResult(checked_votes, _color_part, _color_total)
DOCUMENTS = RunningResult(checked_events, _document_part,
                          lambda parts: parts.groupBy("id").agg(F.max("last").alias("last")).select("id", "last.doc"))


def dead_letter_writer(result: RunningResult, out: str, dead_letters: str, stream: str
                       ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that sends a batch's bad records to ``dead_letters`` and its part of
    the result to ``out``. ``stream`` tells apart the streams that share a dead-letter table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = result.check(batch).persist()
        try:
            bad_records(checked).select(DEAD_LETTER_COLUMNS).write.mode("overwrite").parquet(
                f"{dead_letters}/stream={stream}/batch_id={batch_id}")
            result.part(good_records(checked, QUARANTINE)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        finally:
            checked.unpersist()

    return write


def start_past_bad_records(spark: SparkSession, source: str | DataFrame, result: RunningResult, checkpoint: str, out: str,
                           dead_letters: str, stream: str, files_per_batch: int | None = None, available_now: bool = True,
                           write_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep ``result`` current over a log and set its bad records aside, each once, however often the
    log repeats it and the stream restarts."""
    configure(spark)
    records = source if isinstance(source, DataFrame) else read_record_stream(spark, source, files_per_batch)
    return start(drop_copies(records), checkpoint, "append",
                 write_batch or dead_letter_writer(result, out, dead_letters, stream), available_now=available_now)


def running_result(spark: SparkSession, result: RunningResult, out: str) -> DataFrame | None:
    """The result of all batches so far, or None before the first."""
    parts = read_if_present(spark, out)
    return None if parts is None else result.total(parts)


def read_dead_letters(spark: SparkSession, dead_letters: str) -> DataFrame:
    """The bad records of all streams that share the table."""
    found = read_if_present(spark, dead_letters, f"{DEAD_LETTER_SCHEMA}, stream STRING, batch_id BIGINT")
    return (spark.createDataFrame([], DEAD_LETTER_SCHEMA) if found is None else found).select(DEAD_LETTER_COLUMNS)
