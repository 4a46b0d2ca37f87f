"""Idempotent stream sinks and the snapshots read back from them.

Update-mode results go through ``foreachBatch``: batch N overwrites the folder
``batch_id=N``, so a batch replayed after a crash between its write and its commit
leaves the same files. Readers apply latest-by-key over the batch folders. Publishing
absolute values, never deltas, is what makes replay harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.session import read_if_present


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that overwrites ``path/batch_id=N`` with batch N. The
    batch is computed once; an empty one leaves a table without rows."""
    return lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batch folders of a sink, with their ``batch_id``."""
    schema += ", batch_id BIGINT"
    batches = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if batches is None else batches


def latest_snapshot(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last value written for every key across batches (later batch wins)."""
    agg = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return agg.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def batch_changelog(batches: DataFrame) -> DataFrame:
    """The changelog a stream published: every value written, with the micro-batch that
    wrote it. Update mode writes one row per key a batch touched, so this is the
    successive values of each key at micro-batch granularity, in ``batch_id`` order."""
    return batches.orderBy("batch_id")


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start(df: DataFrame, checkpoint: str, output_mode: str,
          write_batch: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
          fmt: str = "parquet", available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a stream with a checkpoint, either into ``foreachBatch(write_batch)`` or an
    exactly-once file sink (``fmt`` at ``path``, append mode)."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if write_batch is not None:
        return writer.foreachBatch(write_batch).start()
    return writer.format(fmt).option("path", path).start()
