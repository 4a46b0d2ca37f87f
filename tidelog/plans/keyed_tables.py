"""A keyed log read as a table: latest value per key, compaction and counts of keys
per current value, with null values as deletions.

A key's records are ordered by (partition, offset), whatever their timestamps; null
keys are skipped. Latest-per-key is a ``max_by`` aggregate with partial results, so
copies of a record and hot keys cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.running import offset_bucket
from tidelog.operators.tables import (compact_log, count_by_current_value,
                                      group_count_changelog, latest_by_key, regroup_deltas)
from tidelog.plans import table_path
from tidelog.sources.records import LOG_ORDER, distinct_records, read_records
from tidelog.sources.sinks import published

KEYED_LOG = "color_log"


def value_count_changelog(records: DataFrame, chunk_offsets: int = 1 << 17) -> DataFrame:
    """Every successive count of keys per value, records in (partition, offset) order:
    step 0 for the value a record's key leaves, step 1 for the value it takes."""
    bucket = offset_bucket(chunk_offsets)
    deltas = regroup_deltas(records, LOG_ORDER, bucket)
    counts = group_count_changelog(deltas, LOG_ORDER, bucket)
    return counts.select("partition", "offset", F.col("step").cast("int").alias("step"),
                         F.col("group").alias("value"), "count")


def keyed_log(spark: SparkSession, data_dir: str, dedupe: bool = False) -> DataFrame:
    records = read_records(spark, table_path(data_dir, KEYED_LOG))
    return distinct_records(records) if dedupe else records


def latest_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_by_key(keyed_log(spark, data_dir))


def compact_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(compact_log(keyed_log(spark, data_dir)), "compacted")


def color_log_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_current_value(keyed_log(spark, data_dir))


def color_log_counts_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_count_changelog(keyed_log(spark, data_dir, dedupe=True))


# ---- equivalent SQL (DuckDB), used by the tests over the view ``color_log``

LATEST_BY_KEY_SQL = r"""
WITH last AS (
  SELECT key, arg_max_null(value, ("partition", "offset")) AS value
  FROM color_log WHERE key IS NOT NULL GROUP BY key
)
SELECT key, value FROM last WHERE value IS NOT NULL
"""

COMPACT_LOG_SQL = r"""
SELECT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM color_log WHERE key IS NOT NULL
) WHERE rn = 1
"""

COLOR_LOG_COUNTS_SQL = r"""
WITH latest AS (""" + LATEST_BY_KEY_SQL + r"""),
ever AS (SELECT DISTINCT value FROM color_log WHERE key IS NOT NULL AND value IS NOT NULL),
counts AS (SELECT value, count(*) AS n FROM latest GROUP BY value)
SELECT ever.value, COALESCE(counts.n, 0)::BIGINT AS count FROM ever LEFT JOIN counts USING (value)
"""

COLOR_LOG_COUNTS_CHANGELOG_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM color_log WHERE key IS NOT NULL),
prev AS (
  SELECT *, lag(value) OVER (PARTITION BY key ORDER BY "partition", "offset") AS old FROM recs
), deltas AS (
  SELECT "partition", "offset", 0 AS step, old AS v, -1 AS d FROM prev WHERE old IS NOT NULL
  UNION ALL
  SELECT "partition", "offset", 1 AS step, value AS v, 1 AS d FROM prev WHERE value IS NOT NULL
)
SELECT "partition", "offset", step::INT AS step, v AS value,
       (sum(d) OVER (PARTITION BY v ORDER BY "partition", "offset", step
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS count
FROM deltas
"""
