"""Publishing records: keyed JSON and 8-byte long values, to a Parquet log or Kafka."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.wire import long_to_bytes
from tidelog.session import new_run_dir


def keyed_json_records(df: DataFrame, key: Column, fields: dict[str, Column],
                       keep: list[Column] | None = None) -> DataFrame:
    """``(key, value, *keep)`` records whose value is the JSON object of ``fields``, in
    order, without spaces; null fields are written as JSON null."""
    obj = F.struct(*[c.alias(n) for n, c in fields.items()])
    return df.select(key.cast("string").alias("key"),
                     F.to_json(obj, {"ignoreNullFields": "false"}).alias("value"), *(keep or []))


def long_value_records(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value)`` records with the value as an 8-byte big-endian long."""
    return df.select(F.col(key).cast("string").alias("key"), long_to_bytes(F.col(value)).alias("value"))


def write_log(records: DataFrame, path: str) -> None:
    """Append records to a Parquet log folder (the file-based stand-in for a topic)."""
    records.write.mode("append").parquet(path)


def published(records: DataFrame, name: str) -> DataFrame:
    """Append records to a new log folder and return them as a reader of that log sees them."""
    path = new_run_dir(records.sparkSession, name)
    write_log(records, path)
    return records.sparkSession.read.schema(records.schema).parquet(path)


def kafka_sink_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options for ``write/writeStream.format("kafka")``: durable, idempotent producer
    settings and batching; ``key`` and ``value`` columns are sent as they are."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic,
            "kafka.acks": "all", "kafka.enable.idempotence": "true", "kafka.retries": "3",
            "kafka.linger.ms": "20", "kafka.batch.size": str(32 * 1024),
            "kafka.compression.type": "snappy"}
    opts.update(extra)
    return opts
