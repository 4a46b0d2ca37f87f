"""Streaming jobs. Each ``start_*`` function reads a stream of records (a streaming
record frame, such as a Kafka topic, or a folder of exported log files), keeps its
state under ``checkpoint`` and writes to ``out``; each ``*_snapshot`` reads the final
table back. With the same checkpoint a restarted query resumes after
the last committed micro-batch, state included, so no record is counted twice or
skipped; a batch that was written but not committed is replayed into the same folder.

Copies of a record are dropped by their offsets (``collapse_copies``)
where counts would otherwise double (word count, balances); latest-value and regroup
state ignore repeats by themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.aggregates import balance_aggregates, format_balances
from tidelog.operators.bad_records import good_records, bad_records
from tidelog.operators.documents import bulk_index_lines, deliver_bulk, send_bulk, upsert_documents
from tidelog.operators.tables import latest_by_key
from tidelog.plans.bank_balance import checked_transactions
from tidelog.plans.favourite_color import ALLOWED_COLORS, kept_votes
from tidelog.plans.indexing import checked_events
from tidelog.plans.word_count import word_count
from tidelog.session import configure
from tidelog.sources.feed import capture_frames, read_capture_files
from tidelog.sources.records import COORDINATES, LOG_ORDER, TIME_ORDER, read_record_stream
from tidelog.sources.text_files import complete_lines, lines_to_records
from tidelog.streaming.copies import drop_copies
from tidelog.streaming.sinks import batch_writer, latest_snapshot, read_batches, start
from tidelog.streaming.state import group_counts, regroup_stream


def _source(spark: SparkSession, source: str | DataFrame, files_per_batch: int | None) -> DataFrame:
    """A streaming record frame: ``source`` is either one already (for example
    ``read_kafka(spark, options, streaming=True)``) or a folder of exported log files."""
    configure(spark)
    if isinstance(source, DataFrame):
        return source
    return read_record_stream(spark, source, files_per_batch)


def collapse_copies(records: DataFrame, copy_window: str | None = None) -> DataFrame:
    """Drop repeated copies of a record on a stream.

    By default a bitmap of the offsets seen is kept in state: exact, and about one bit per
    record. When copies are known to arrive within ``copy_window`` of each other (for
    example ``"2 hours"``), older state is evicted and stays bounded. The window runs on
    arrival time, so a record with a late timestamp is never dropped.
    """
    if copy_window:
        arrived = records.withColumn("__arrived", F.current_timestamp()).withWatermark("__arrived", copy_window)
        return arrived.dropDuplicatesWithinWatermark(COORDINATES).drop("__arrived")
    return drop_copies(records)


# ---- word count --------------------------------------------------------------------

def start_word_count(spark: SparkSession, source: str, checkpoint: str, out: str,
                     on_error: str = "fail", files_per_batch: int | None = None,
                     available_now: bool = True, copy_window: str | None = None,
                     write_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Running word counts; every batch writes the new total of each word it touched."""
    lines = _source(spark, source, files_per_batch).select("key", "value", *COORDINATES)
    records = collapse_copies(lines, copy_window)
    return start(word_count(records, on_error), checkpoint, "update", write_batch or batch_writer(out),
                 available_now=available_now)


def word_count_snapshot(spark: SparkSession, out: str) -> DataFrame:
    return latest_snapshot(read_batches(spark, out, "word STRING, count BIGINT"), ["word"], ["count"])


# ---- bank balance ------------------------------------------------------------------

def start_bank_balance(spark: SparkSession, source: str, checkpoint: str, out: str,
                       on_error: str = "fail", files_per_batch: int | None = None,
                       available_now: bool = True, copy_window: str | None = None,
                       write_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Running balances; every batch writes the absolute balance of each account it touched."""
    # Values are decoded first, so the shuffle by offsets carries amounts and times, not JSON.
    good = good_records(checked_transactions(_source(spark, source, files_per_batch)), on_error)
    tx = collapse_copies(good.select("topic", "partition", "offset", "key", "amount", "time"), copy_window)
    balances = format_balances(balance_aggregates(tx))
    return start(balances, checkpoint, "update", write_batch or batch_writer(out),
                 available_now=available_now)


def bank_balance_snapshot(spark: SparkSession, out: str) -> DataFrame:
    batches = read_batches(spark, out, "key STRING, count BIGINT, balance BIGINT, time STRING")
    return latest_snapshot(batches, ["key"], ["count", "balance", "time"])


# ---- latest value per key ----------------------------------------------------------

def start_latest_by_key(spark: SparkSession, source: str, checkpoint: str, out: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Latest value per key; every batch writes the keys it changed, deletions as null."""
    records = _source(spark, source, files_per_batch)
    latest = latest_by_key(records, LOG_ORDER, keep_deletes=True)
    return start(latest, checkpoint, "update", batch_writer(out), available_now=available_now)


def latest_by_key_snapshot(spark: SparkSession, out: str) -> DataFrame:
    snap = latest_snapshot(read_batches(spark, out, "key STRING, value STRING"), ["key"], ["value"])
    return snap.where(F.col("value").isNotNull())


# ---- counts per current value ------------------------------------------------------

def start_value_counts(spark: SparkSession, source: str, checkpoint: str, out: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keys per current value of a keyed log with deletions, retracting old values."""
    records = _source(spark, source, files_per_batch)
    counts = group_counts(regroup_stream(records, "key", "value", LOG_ORDER))
    return start(counts.withColumnRenamed("group", "value"), checkpoint, "update",
                 batch_writer(out), available_now=available_now)


def value_counts_snapshot(spark: SparkSession, out: str) -> DataFrame:
    return latest_snapshot(read_batches(spark, out, "value STRING, count BIGINT"), ["value"], ["count"])


def start_favourite_color(spark: SparkSession, source: str, checkpoint: str, out: str,
                          on_error: str = "fail", allowed: list[str] | None = None,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Users per current colour; a new vote retracts the user's old colour."""
    records = _source(spark, source, files_per_batch)
    kept = kept_votes(records, on_error, allowed or ALLOWED_COLORS)
    counts = group_counts(regroup_stream(kept, "user", "color", TIME_ORDER))
    return start(counts.withColumnRenamed("group", "color"), checkpoint, "update",
                 batch_writer(out), available_now=available_now)


def favourite_color_snapshot(spark: SparkSession, out: str) -> DataFrame:
    return latest_snapshot(read_batches(spark, out, "color STRING, count BIGINT"), ["color"], ["count"])


# ---- document indexing -------------------------------------------------------------

def index_batch_writer(store: str, metrics: str, on_error: str = "fail"
                       ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body of the indexer: the last value per id in the batch is written
    to ``store/batch_id=N`` (overwritten on replay), bad records fail the batch or go to
    ``store/../quarantine``, and ``metrics/batch_id=N`` records what the batch received
    and wrote. Empty batches write nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        checked = checked_events(batch).select("id", "value", "reason", *TIME_ORDER)
        good = good_records(checked, on_error)
        docs = (good.groupBy("id").agg(F.max_by(F.col("value"), F.struct(*TIME_ORDER)).alias("doc")))
        docs.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        if on_error == "quarantine":
            bad_records(checked).write.mode("overwrite").parquet(f"{store}_quarantine/batch_id={batch_id}")
        written = batch.sparkSession.read.parquet(f"{store}/batch_id={batch_id}").count()
        stats = checked.agg(F.count("*").alias("received"), F.count("reason").alias("bad"))
        (stats.select(F.lit(batch_id).cast("bigint").alias("batch"), "received", "bad",
                      (F.col("received") - F.col("bad")).alias("good"),
                      F.lit(written).cast("bigint").alias("written"))
         .write.mode("overwrite").parquet(f"{metrics}/batch_id={batch_id}"))
        batch.unpersist()
    return write


def start_indexer(spark: SparkSession, source: str, checkpoint: str, store: str, metrics: str,
                  on_error: str = "fail", files_per_batch: int | None = None,
                  write_batch: Callable[[DataFrame, int], None] | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Index a change-event log stream by ``meta.id`` into a batch-folder store."""
    records = _source(spark, source, files_per_batch)
    writer = write_batch or index_batch_writer(store, metrics, on_error)
    return start(records, checkpoint, "append", writer, available_now=available_now)


def indexed_store(spark: SparkSession, base: DataFrame | None, store: str) -> DataFrame:
    """The store after the stream: ``base`` documents not written plus every written id
    with its last value (later batches win)."""
    written = latest_snapshot(read_batches(spark, store, "id STRING, doc STRING"), ["id"], ["doc"])
    return upsert_documents(base, written)


def compact_store(spark: SparkSession, base: DataFrame | None, store: str, out: str) -> DataFrame:
    """Fold the stream's per-batch document folders into one new snapshot of the store
    at ``out`` (never over its own input) and return it; readers can then switch to the
    snapshot and older batch folders can be retired."""
    indexed_store(spark, base, store).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def index_metrics(spark: SparkSession, metrics: str) -> DataFrame:
    """Per micro-batch: records received, bad, good, and documents written."""
    return read_batches(spark, metrics,
                        "batch BIGINT, received BIGINT, bad BIGINT, good BIGINT, written BIGINT"
                        ).drop("batch_id")


def bulk_send_writer(sender: Callable[[str], list[dict]], index: str, on_error: str = "fail",
                     max_bytes: int = 5 << 20, max_docs: int = 1000,
                     create_index: Callable[[str], None] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that sends each batch's last document per id to a search
    index in size-capped bulk requests. Empty batches send nothing. A rejected item
    fails the batch, so its input positions are not committed and it is retried;
    replaying it rewrites the same documents. ``create_index(index)`` is called before the
    first request and creates the index if it is absent."""
    waiting = [create_index] if create_index else []

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if waiting:
            waiting[0](index)
            waiting.clear()
        good = good_records(checked_events(batch), on_error)
        docs = good.groupBy("id").agg(F.max_by(F.col("value"), F.struct(*TIME_ORDER)).alias("doc"))
        send_bulk(bulk_index_lines(docs, index), sender, max_bytes, max_docs)
    return write


def deliver_writer(sender: Callable[[str], list[dict]], index: str, outcomes: str, on_error: str = "fail",
                   create_index: Callable[[str], None] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that sends every good record of a batch to a search index and goes on past
    those it rejects. Batch N's outcomes go to ``outcomes/batch_id=N``, so a replay changes nothing. Empty
    batches send nothing; ``create_index(index)`` is called before the first request."""
    waiting = [create_index] if create_index else []

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        while waiting:
            waiting.pop()(index)
        good = good_records(checked_events(batch), on_error)
        lines = bulk_index_lines(good.withColumn("doc", F.col("value")), index, TIME_ORDER)
        deliver_bulk(lines, sender, TIME_ORDER, f"{outcomes}/batch_id={batch_id}")
    return write


def start_delivery(spark: SparkSession, source: str | DataFrame, checkpoint: str,
                   write_batch: Callable[[DataFrame, int], None], files_per_batch: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Send a change-event log to an index with a ``deliver_writer``, each record once."""
    return start(drop_copies(_source(spark, source, files_per_batch)), checkpoint, "append", write_batch,
                 available_now=available_now)


# ---- capture files and text files -------------------------------------------------

def start_feed_capture(spark: SparkSession, folder: str, checkpoint: str, out: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Capture files arriving in ``folder`` to change-event records, each file read whole
    exactly once (the file sink's own log makes the output exactly-once too)."""
    configure(spark)
    frames = capture_frames(read_capture_files(spark, folder, True, files_per_batch))
    return start(frames, checkpoint, "append", path=out, available_now=available_now)


def start_text_to_log(spark: SparkSession, folder: str, checkpoint: str, log: str,
                      topic: str = "text-lines", files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Complete lines of text files arriving in ``folder`` appended to a record log
    (Parquet), one unkeyed record per line, each file read once across restarts."""
    configure(spark)
    files = read_capture_files(spark, folder, True, files_per_batch)
    records = lines_to_records(complete_lines(files, with_position=True), topic)
    return start(records, checkpoint, "append", path=log, available_now=available_now)


def start_log_to_text(spark: SparkSession, log: str, checkpoint: str, out: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Records of a log written out as LF-terminated lines of text files, each record
    once across restarts (the file sink's own commit log)."""
    configure(spark)
    reader = spark.readStream.schema(TEXT_LOG_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return start(reader.load(log).select("value"), checkpoint, "append", path=out, fmt="text",
                 available_now=available_now)


TEXT_LOG_SCHEMA = "key STRING, value STRING, topic STRING, file_name STRING, line_no INT"
