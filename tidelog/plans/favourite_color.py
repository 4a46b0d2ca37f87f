"""Favourite colour: how many users currently prefer each allowed colour?

Votes are unkeyed ``user,colour`` lines, ordered by (timestamp, partition, offset).
Malformed lines (null, empty, no comma, nothing after the commas) are bad records.
Only exactly ``green``, ``red`` and ``blue`` are kept, and the filter runs before the
per-user table, so a disallowed vote leaves the user's earlier vote standing. A user's
current colour is that of their last kept vote; a colour every user has left stays
with count 0.

Plans: the per-user latest colour is a ``max_by`` aggregate with partial results, so
very active voters are combined map-side; the colours ever named ride along as a set
per user, bounded by the allow-list, so one scan feeds both. Copies of a record are
harmless to both aggregates, so no de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.payloads import vote_columns
from tidelog.functions.times import utc_day
from tidelog.functions.wire import long_to_bytes
from tidelog.operators.bad_records import QUARANTINE, bad_records, good_records
from tidelog.operators.estimates import distinct_estimate
from tidelog.operators.running import balanced_time_chunks, time_bucket
from tidelog.operators.tables import group_count_changelog, regroup_deltas
from tidelog.operators.transforms import filter_values_in
from tidelog.plans import table_path
from tidelog.session import cut_lineage
from tidelog.sources.records import TIME_ORDER, distinct_records, read_records
from tidelog.sources.sinks import published

VOTE_LOG = "color_votes"
# The colours a vote may name, compared exactly (case-sensitive, untrimmed).
ALLOWED_COLORS = ["green", "red", "blue"]


def checked_votes(records: DataFrame) -> DataFrame:
    cols = vote_columns(F.col("value"))
    return records.select("key", "value", "topic", "partition", "offset", "timestamp",
                          *[c.alias(n) for n, c in cols.items()])


def vote_pairs(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Well-formed votes: ``(partition, offset, timestamp, user, color)``, any colour."""
    return good_records(checked_votes(records), on_error).select(
        "partition", "offset", "timestamp", "user", "color")


def vote_quarantine(records: DataFrame) -> DataFrame:
    """Malformed vote lines: ``(partition, offset, value, reason)``."""
    return bad_records(checked_votes(records)).select("partition", "offset", "value", "reason")


def kept_votes(records: DataFrame, on_error: str = "fail",
               allowed: list[str] | None = None) -> DataFrame:
    pairs = vote_pairs(records, on_error)
    return filter_values_in(pairs, list(allowed or ALLOWED_COLORS), column="color")


def current_colors(kept: DataFrame) -> DataFrame:
    """Each user's latest kept vote: ``(user, color)`` (the compacted per-user log)."""
    return kept.groupBy("user").agg(F.max_by(F.col("color"), F.struct(*TIME_ORDER)).alias("color"))


def favourite_color(records: DataFrame, on_error: str = "fail",
                    allowed: list[str] | None = None) -> DataFrame:
    """``(color, count)`` for every colour some kept vote named, zero rows included."""
    kept = kept_votes(records, on_error, allowed)
    per_user = kept.groupBy("user").agg(
        F.max_by(F.col("color"), F.struct(*TIME_ORDER)).alias("current"),
        F.collect_set("color").alias("named"))
    per_color = per_user.select(F.explode("named").alias("color"),
                                (F.col("color") == F.col("current")).cast("bigint").alias("is_current"))
    return per_color.groupBy("color").agg(F.sum("is_current").cast("bigint").alias("count"))


def color_switches(records: DataFrame, on_error: str = "fail", allowed: list[str] | None = None) -> DataFrame:
    """``(day, from_color, to_color, users)``: how many users ended a UTC day with another colour than
    the day before; ``from_color`` is null for users who had none.

    Votes are reduced to one per user and day first, map-side, so that only days are put in order.
    """
    kept = kept_votes(records, on_error, allowed)
    days = kept.groupBy("user", utc_day(F.col("timestamp")).alias("day")).agg(
        F.max_by(F.col("color"), F.struct(*TIME_ORDER)).alias("to_color"))
    before = F.lag("to_color").over(Window.partitionBy("user").orderBy("day"))
    moves = days.withColumn("from_color", before).where(~F.col("from_color").eqNullSafe(F.col("to_color")))
    return moves.groupBy("day", "from_color", "to_color").agg(F.count("*").alias("users"))


def color_count_records(counts: DataFrame) -> DataFrame:
    """Output log records: key the colour, value its count as an 8-byte big-endian long."""
    return counts.select(F.col("color").alias("key"), long_to_bytes(F.col("count")).alias("value"))


def favourite_color_changelog(records: DataFrame, on_error: str = "fail",
                              allowed: list[str] | None = None,
                              bucket_seconds: int | None = None,
                              chunk_rows: int = 1_000_000) -> DataFrame:
    """Every successive colour count: per kept vote, the old colour's count after the
    user leaves it (step 0, when the user had one), then the voted colour's count
    after the user joins it (step 1).

    The previous colour of a user and the running count of a colour are both computed
    per time chunk plus the totals of earlier chunks, so neither a busy voter nor a
    popular colour lands in a single task.
    """
    kept = cut_lineage(kept_votes(records, on_error, allowed).select(
        F.col("user").alias("key"), F.col("color").alias("value"), *TIME_ORDER))
    if bucket_seconds:
        bucket = time_bucket(bucket_seconds)
        deltas = regroup_deltas(kept, TIME_ORDER, bucket, checkpoint=False)
        counts = group_count_changelog(deltas, TIME_ORDER, bucket)
    else:
        # Chunks cut at quantiles of vote time; deltas carry the vote's time, so the
        # same cuts place every delta in its vote's chunk.
        chunk = balanced_time_chunks(kept, chunk_rows)
        bucket = F.col("__time_chunk")
        deltas = regroup_deltas(chunk(kept), TIME_ORDER, bucket, checkpoint=False)
        counts = group_count_changelog(chunk(deltas), TIME_ORDER, bucket)
    return counts.select("partition", "offset", F.col("step").cast("int").alias("step"),
                         F.col("group").alias("color"), "count")


def distinct_voters(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """One row: estimated number of users with a well-formed vote."""
    return distinct_estimate(vote_pairs(records, on_error), F.col("user"), "voters")


# ---- jobs over a data folder -------------------------------------------------------

def vote_log(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    records = read_records(spark, table_path(data_dir, VOTE_LOG))
    return distinct_records(records) if dedupe else records


def favourite_color_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    # Latest-per-user and the set of named colours are immune to repeated copies.
    return favourite_color(vote_log(spark, data_dir, dedupe=False), on_error)


def favourite_color_records_job(spark: SparkSession, data_dir: str,
                                on_error: str = QUARANTINE) -> DataFrame:
    return published(color_count_records(favourite_color_job(spark, data_dir, on_error)), "favourite-color-output")


def favourite_color_compacted_job(spark: SparkSession, data_dir: str,
                                  on_error: str = QUARANTINE) -> DataFrame:
    return published(current_colors(kept_votes(vote_log(spark, data_dir, dedupe=False), on_error)), "favourite-color-compacted")


def favourite_color_changelog_job(spark: SparkSession, data_dir: str,
                                  on_error: str = QUARANTINE) -> DataFrame:
    return favourite_color_changelog(vote_log(spark, data_dir), on_error)


def vote_pairs_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return vote_pairs(vote_log(spark, data_dir), on_error)


def vote_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_quarantine(vote_log(spark, data_dir))


def distinct_voters_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return distinct_voters(vote_log(spark, data_dir, dedupe=False), on_error)


# ---- equivalent SQL (DuckDB), used by the tests over the view ``color_votes``

_KEPT_VOTES_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM color_votes),
pairs AS (
  SELECT "partition", "offset", "timestamp", string_split(value, ',')[1] AS "user",
         string_split(value, ',')[2] AS color
  FROM recs WHERE value IS NOT NULL AND regexp_matches(value, '^[^,]*,+[^,]')
)
SELECT * FROM pairs WHERE color IN ('green', 'red', 'blue')
"""

FAVOURITE_COLOR_SQL = r"""
WITH kept AS (""" + _KEPT_VOTES_SQL + r"""),
cur AS (SELECT "user", arg_max(color, ("timestamp", "partition", "offset")) AS color FROM kept GROUP BY "user"),
named AS (SELECT DISTINCT color FROM kept),
counts AS (SELECT color, count(*) AS n FROM cur GROUP BY color)
SELECT named.color, COALESCE(counts.n, 0)::BIGINT AS count FROM named LEFT JOIN counts USING (color)
"""

FAVOURITE_COLOR_COMPACTED_SQL = r"""
WITH kept AS (""" + _KEPT_VOTES_SQL + r""")
SELECT "user", arg_max(color, ("timestamp", "partition", "offset")) AS color FROM kept GROUP BY "user"
"""

VOTE_PAIRS_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM color_votes)
SELECT "partition", "offset", "timestamp", string_split(value, ',')[1] AS "user",
       string_split(value, ',')[2] AS color
FROM recs WHERE value IS NOT NULL AND regexp_matches(value, '^[^,]*,+[^,]')
"""

FAVOURITE_COLOR_CHANGELOG_SQL = r"""
WITH kept AS (""" + _KEPT_VOTES_SQL + r"""),
prev AS (
  SELECT *, lag(color) OVER (PARTITION BY "user" ORDER BY "timestamp", "partition", "offset") AS old
  FROM kept
), deltas AS (
  SELECT "timestamp", "partition", "offset", 0 AS step, old AS color, -1 AS d FROM prev WHERE old IS NOT NULL
  UNION ALL
  SELECT "timestamp", "partition", "offset", 1 AS step, color, 1 AS d FROM prev
)
SELECT "partition", "offset", step::INT AS step, color,
       (sum(d) OVER (PARTITION BY color ORDER BY "timestamp", "partition", "offset", step
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS count
FROM deltas
"""

FAVOURITE_COLOR_RECORDS_SQL = r"""
WITH fc AS (""" + FAVOURITE_COLOR_SQL + r""")
SELECT color AS key, unhex(lpad(printf('%X', count), 16, '0'))::BLOB AS value FROM fc
"""

VOTE_QUARANTINE_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM color_votes)
SELECT "partition", "offset", value,
       CASE WHEN value IS NULL THEN 'null value'
            WHEN value = '' THEN 'empty value'
            WHEN NOT contains(value, ',') THEN 'no comma'
            ELSE 'nothing after the commas' END AS reason
FROM recs WHERE value IS NULL OR NOT regexp_matches(value, '^[^,]*,+[^,]')
"""


def color_switches_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return color_switches(vote_log(spark, data_dir), on_error)
