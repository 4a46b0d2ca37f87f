"""The record frame: one row per log record, with Kafka's column names.

``key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP``.
A record is addressed by (topic, partition, offset); offsets order the records of one
partition and nothing orders records across partitions. Exports may deliver a record
twice, always with identical content, so ``distinct_records`` collapses the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
COORDINATES = ["topic", "partition", "offset"]

# Orders used by the order-dependent operators. Keyed logs put every record of a key
# in one partition, so (partition, offset) is the log order of a key. Unkeyed logs
# spread one user's records over partitions; (timestamp, partition, offset) is a
# deterministic total order for them.
LOG_ORDER = ["partition", "offset"]
TIME_ORDER = ["timestamp", "partition", "offset"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported log (Parquet) and apply the declared record schema."""
    return conform_records(spark.read.parquet(path))


def read_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Read a folder of exported log files as a stream, oldest file first."""
    reader = spark.readStream.schema(RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform_records(reader.load(path))


def conform_records(df: DataFrame) -> DataFrame:
    """Cast to the record schema, in column order; extra columns are dropped."""
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def require_coordinates(df: DataFrame) -> DataFrame:
    """Fail the job on a row that has no topic, partition or offset."""
    missing = F.col("topic").isNull() | F.col("partition").isNull() | F.col("offset").isNull()
    return df.where(F.when(missing, F.raise_error(F.lit("record without topic, partition or offset")))
                    .otherwise(F.lit(True)))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a record are identical, so any copy is kept. Copies are dropped map-side
    first, and the shuffle spreads evenly because offsets are unique per partition,
    whatever the key skew.
    """
    return df.dropDuplicates(COORDINATES)


def from_kafka(df: DataFrame) -> DataFrame:
    """Turn Spark's Kafka source rows (binary key/value) into the record frame.

    Invalid UTF-8 is replaced rather than failing the decode, as a string
    deserializer would do.
    """
    return df.select(
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def read_kafka(spark: SparkSession, options: dict[str, str], streaming: bool = False) -> DataFrame:
    """A Kafka topic as the record frame (needs Spark's Kafka connector on the classpath);
    build ``options`` with ``kafka_source_options``."""
    reader = spark.readStream if streaming else spark.read
    return from_kafka(reader.format("kafka").options(**options).load())


def kafka_source_options(bootstrap_servers: str, topic: str, starting_offsets: str | dict = "earliest",
                         **extra: str) -> dict[str, str]:
    """Options for ``spark.read/readStream.format("kafka")``.

    ``starting_offsets`` is ``earliest``, ``latest`` or ``{partition: offset}``; it only
    applies when a streaming query has no checkpoint yet, as with a consumer group that
    has no committed position.
    """
    if isinstance(starting_offsets, dict):
        import json
        starting = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    else:
        starting = starting_offsets
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting}
    opts.update(extra)
    return opts


def record_id(topic: Column | str = "topic", partition: Column | str = "partition",
              offset: Column | str = "offset") -> Column:
    """A record's position as one string id: ``topic_partition_offset``."""
    return F.concat_ws("_", F.col(topic) if isinstance(topic, str) else topic,
                       (F.col(partition) if isinstance(partition, str) else partition).cast("string"),
                       (F.col(offset) if isinstance(offset, str) else offset).cast("string"))
