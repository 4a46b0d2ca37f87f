"""Log housekeeping jobs: loading an export, start positions, reading from saved
positions, and piping text files through a log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.plans import table_path
from tidelog.session import new_run_dir
from tidelog.sources.positions import partition_end_offsets, read_incrementally
from tidelog.sources.records import distinct_records, read_records, require_coordinates
from tidelog.sources.sinks import published
from tidelog.sources.text_files import complete_lines, lines_to_records, read_text_lines, write_text

DEFAULT_START = {0: 100, 1: 200}


def scan_topic_records_job(spark: SparkSession, data_dir: str, table: str = "bank_transactions"
                           ) -> DataFrame:
    """The export in the record schema, one row per record; rows without coordinates fail."""
    return distinct_records(require_coordinates(read_records(spark, table_path(data_dir, table))))


def partition_end_offsets_job(spark: SparkSession, data_dir: str,
                              table: str = "bank_transactions") -> DataFrame:
    return partition_end_offsets(read_records(spark, table_path(data_dir, table)))


def read_from_positions_job(spark: SparkSession, data_dir: str,
                            start: str | dict[int, int] | None = None,
                            table: str = "bank_transactions",
                            positions_path: str | None = None) -> DataFrame:
    """Read the log as a consumer that resumes from its saved positions, starting at
    ``start`` (default ``{0: 100, 1: 200}``) when none are saved. The records are copied to
    a log of their own, and only then the next positions are saved. Without
    ``positions_path`` a fresh consumer folder is used."""
    records = read_records(spark, table_path(data_dir, table))
    path = positions_path or f"{new_run_dir(spark, 'positions')}/{table}"
    read, commit = read_incrementally(records, path, DEFAULT_START if start is None else start)
    copied = published(read, "consumed")
    commit()
    return copied


def pipe_text_files_job(spark: SparkSession, data_dir: str, table: str = "feed_captures") -> DataFrame:
    """Complete lines of the captured text files, copied into a log and from there to text files."""
    lines = complete_lines(spark.read.parquet(table_path(data_dir, table)))
    folder = new_run_dir(spark, "text-files")
    write_text(published(lines_to_records(lines, "text-lines"), "text-lines"), folder)
    return read_text_lines(spark, folder)


SCAN_TOPIC_RECORDS_SQL = r"""
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM bank_transactions
"""

PARTITION_END_OFFSETS_SQL = r"""
SELECT topic, "partition", count(DISTINCT "offset")::BIGINT AS records,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM bank_transactions GROUP BY topic, "partition"
"""

READ_FROM_POSITIONS_SQL = r"""
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM bank_transactions
WHERE ("partition" = 0 AND "offset" >= 100) OR ("partition" = 1 AND "offset" >= 200)
   OR "partition" NOT IN (0, 1)
"""

PIPE_TEXT_FILES_SQL = r"""
WITH parts AS (SELECT string_split_regex(body, '\r?\n') AS l FROM feed_captures)
SELECT unnest(l[1:len(l) - 1]) AS line FROM parts
"""
