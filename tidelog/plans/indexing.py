"""Indexing a change-event log into a document store, and the store's lookups.

Each change event is identified by its own ``meta.id``; its value, verbatim, wholly
replaces the document of that id, so redelivered events change nothing. Records are
taken in (timestamp, partition, offset) order, and an id ends with its last value.
Bad payloads (null or empty, not a JSON object, ``meta`` not an object, an id that is
missing, null, an object or an array) fail the job or are quarantined.

Plans: the last value per id is a ``max_by`` aggregate with partial results (an id
delivered a thousand times is reduced map-side), and the upsert is a single shuffle
of store and updates on the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.payloads import change_event_id_columns, json_object_reason
from tidelog.operators.bad_records import QUARANTINE, bad_records, good_records
from tidelog.operators.documents import (DOC_SCHEMA, bulk_index_lines, delete_documents, get_documents,
                                         latest_documents, requests_by_method, upsert_documents)
from tidelog.operators.running import previous_value, running_totals, time_bucket
from tidelog.plans import table_path
from tidelog.sources.feed import capture_frames
from tidelog.session import cut_lineage, read_if_present
from tidelog.sources.records import TIME_ORDER, distinct_records, read_records, record_id
from tidelog.sources.sinks import published

CHANGE_LOG = "change_records"
DOC_STORE = "doc_index"
DOC_REQUESTS = "doc_requests"
FEED_CAPTURES = "feed_captures"
DEFAULT_INDEX = "wikimedia"


def checked_events(records: DataFrame) -> DataFrame:
    cols = change_event_id_columns(F.col("value"))
    return records.select("*", *[c.alias(n) for n, c in cols.items()])


def change_record_ids(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """``(partition, offset, timestamp, id)`` of every good change record."""
    return good_records(checked_events(records), on_error).select(
        "partition", "offset", "timestamp", "id")


def event_quarantine(records: DataFrame) -> DataFrame:
    """Change records whose id cannot be found: ``(partition, offset, value, reason)``."""
    return bad_records(checked_events(records)).select("partition", "offset", "value", "reason")


def event_documents(records: DataFrame, on_error: str = "fail",
                    order: list[str] | None = None) -> DataFrame:
    """The last value of every id among the change records: ``(id, doc)``."""
    good = good_records(checked_events(records), on_error)
    return latest_documents(good, order or TIME_ORDER)


def index_change_records(records: DataFrame, store: DataFrame | None,
                         on_error: str = "fail") -> DataFrame:
    """The store after indexing the records: untouched documents plus every written id
    with its last value."""
    return upsert_documents(store, event_documents(records, on_error))


def document_history(records: DataFrame, on_error: str = "fail", chunk_seconds: int = 600) -> DataFrame:
    """Every version of every document: ``(id, version, valid_from, valid_to, doc)``; ``valid_to`` is null
    for the present one.

    A record starts a version unless its value equals that of its id's record before it. Values are
    compared by their SHA-256, over chunks of ``chunk_seconds``, so that an id with very many records
    is spread over many tasks. Each record should occur once.
    """
    good = good_records(checked_events(records), on_error).select(
        "id", "value", *TIME_ORDER, F.unhex(F.sha2("value", 256)).alias("digest"))
    chunk = time_bucket(chunk_seconds)
    compared = previous_value(good, ["id"], TIME_ORDER, chunk, "digest", "before")
    started = compared.where(~F.col("digest").eqNullSafe(F.col("before"))).drop("digest", "before")
    versions = cut_lineage(running_totals(started, ["id"], TIME_ORDER, chunk, sums={"version": F.lit(1)}))
    following = versions.select("id", (F.col("version") - 1).alias("version"), F.col("timestamp").alias("valid_to"))
    return versions.join(following, ["id", "version"], "left").select(
        "id", F.col("version").cast("int").alias("version"), F.col("timestamp").alias("valid_from"), "valid_to",
        F.col("value").alias("doc"))


def coordinate_documents(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Documents identified by record position (``topic_partition_offset``): every
    delivered record is its own document. Bad: null, invalid JSON, not an object."""
    checked = records.withColumn("reason", json_object_reason(F.col("value")))
    return good_records(checked, on_error).select(record_id().alias("id"), F.col("value").alias("doc"))


def bulk_requests(records: DataFrame, index: str = DEFAULT_INDEX, on_error: str = "fail") -> DataFrame:
    """Bulk request lines ``(id, action, source)`` for the last value of every id."""
    return bulk_index_lines(event_documents(records, on_error), index)


def run_totals(records: DataFrame) -> DataFrame:
    """One row for a whole run: records ``received``, ``bad``, ``written`` (good records,
    one write each) and ``documents`` (distinct ids written)."""
    checked = checked_events(records)
    return checked.agg(
        F.count("*").alias("received"),
        F.count(F.col("reason")).alias("bad"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("written"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("id"))).alias("documents"),
    )


def feed_documents(captures: DataFrame, on_error: str = "fail") -> DataFrame:
    """Capture files to documents: data messages identified by ``meta.id``, the last
    version of every id in (file_name, frame) order."""
    frames = capture_frames(captures)
    return event_documents(frames, on_error, order=["file_name", "frame"])


# ---- jobs over a data folder -------------------------------------------------------

def change_log(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """The change-event log; ``dedupe=False`` where the job is immune to repeated copies
    (last value per id), which saves a shuffle of the raw payloads."""
    records = read_records(spark, table_path(data_dir, CHANGE_LOG))
    return distinct_records(records) if dedupe else records


def document_store(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The current store, or None when it does not exist yet (an absent store is empty
    and is created by the first write)."""
    store = read_if_present(spark, table_path(data_dir, DOC_STORE))
    return None if store is None else store.select("id", "doc")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current store; an absent one is empty."""
    store = document_store(spark, data_dir)
    return spark.createDataFrame([], DOC_SCHEMA) if store is None else store


def document_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, DOC_REQUESTS))


def index_change_records_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return index_change_records(change_log(spark, data_dir, dedupe=False),
                                document_store(spark, data_dir), on_error)


def document_history_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return document_history(change_log(spark, data_dir), on_error)


def index_by_coordinates_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return coordinate_documents(change_log(spark, data_dir), on_error)


def change_record_ids_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return change_record_ids(change_log(spark, data_dir), on_error)


def feed_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_quarantine(change_log(spark, data_dir))


def bulk_index_requests_job(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX,
                            on_error: str = QUARANTINE) -> DataFrame:
    return bulk_requests(change_log(spark, data_dir, dedupe=False), index, on_error)


def index_run_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_totals(change_log(spark, data_dir))


def get_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups = requests_by_method(document_requests(spark, data_dir), "GET")
    return get_documents(stored_documents(spark, data_dir), lookups)


def delete_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    deletes = requests_by_method(document_requests(spark, data_dir), "DELETE")
    return published(delete_documents(stored_documents(spark, data_dir), deletes), "document-store")


def capture_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, FEED_CAPTURES))


def feed_capture_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(capture_frames(capture_table(spark, data_dir)), "recent-changes")


def index_change_feed_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return feed_documents(capture_table(spark, data_dir), on_error)


# ---- equivalent SQL (DuckDB), used by the tests

GET_DOCUMENTS_SQL = r"""
SELECT id, doc FROM doc_index
WHERE id IN (SELECT id FROM doc_requests WHERE method = 'GET' AND id IS NOT NULL)
"""

DELETE_DOCUMENTS_SQL = r"""
SELECT id, doc FROM doc_index
WHERE id NOT IN (SELECT id FROM doc_requests WHERE method = 'DELETE' AND id IS NOT NULL)
"""

# Good change records with their id: the value is a JSON object without repeated fields
# (checked at the top level and in ``meta``), ``meta`` is an object, and ``meta.id`` is a
# string, number or boolean.
_CHANGE_IDS_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records),
parsed AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM recs),
fields AS (
  SELECT *, json_type(j) AS jt, json_type(j->'meta') AS mt, json_type(j->'meta'->'id') AS it,
         j->'meta'->>'id' AS id
  FROM parsed
)
SELECT topic, "partition", "offset", "timestamp", value, id FROM fields
WHERE value IS NOT NULL AND value <> '' AND j IS NOT NULL AND jt = 'OBJECT'
  AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
  AND mt = 'OBJECT' AND len(json_keys(j->'meta')) = len(list_distinct(json_keys(j->'meta')))
  AND it IS NOT NULL AND it NOT IN ('NULL', 'OBJECT', 'ARRAY')
"""

CHANGE_RECORD_IDS_SQL = r"""
WITH good AS (""" + _CHANGE_IDS_SQL + r""")
SELECT "partition", "offset", "timestamp", id FROM good
"""

_LATEST_EVENT_DOCS_SQL = r"""
SELECT id, arg_max(value, ("timestamp", "partition", "offset")) AS doc
FROM (""" + _CHANGE_IDS_SQL + r""") GROUP BY id
"""

INDEX_CHANGE_RECORDS_SQL = r"""
WITH latest AS (""" + _LATEST_EVENT_DOCS_SQL + r""")
SELECT id, doc FROM latest
UNION ALL
SELECT id, doc FROM doc_index WHERE id NOT IN (SELECT id FROM latest)
"""

BULK_INDEX_REQUESTS_SQL = r"""
WITH latest AS (""" + _LATEST_EVENT_DOCS_SQL + r""")
SELECT id, '{"index":{"_index":"wikimedia","_id":' || to_json(id)::VARCHAR || '}}' AS action,
       doc AS source
FROM latest
"""

INDEX_RUN_TOTALS_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records),
good AS (""" + _CHANGE_IDS_SQL + r""")
SELECT (SELECT count(*) FROM recs)::BIGINT AS received,
       ((SELECT count(*) FROM recs) - (SELECT count(*) FROM good))::BIGINT AS bad,
       (SELECT count(*) FROM good)::BIGINT AS written,
       (SELECT count(DISTINCT id) FROM good)::BIGINT AS documents
"""

INDEX_BY_COORDINATES_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records),
parsed AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM recs)
SELECT topic || '_' || "partition" || '_' || "offset" AS id, value AS doc FROM parsed
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
"""

FEED_QUARANTINE_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records),
parsed AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM recs),
fields AS (
  SELECT *, json_type(j) AS jt, json_type(j->'meta') AS mt, json_type(j->'meta'->'id') AS it FROM parsed
), checked AS (
  SELECT "partition", "offset", value, CASE
    WHEN value IS NULL OR value = '' THEN 'null or empty value'
    WHEN j IS NULL OR len(json_keys(j)) <> len(list_distinct(json_keys(j)))
         OR (mt = 'OBJECT' AND len(json_keys(j->'meta')) <> len(list_distinct(json_keys(j->'meta'))))
      THEN 'invalid JSON'
    WHEN jt <> 'OBJECT' THEN 'not a JSON object'
    WHEN mt IS NULL OR mt <> 'OBJECT' THEN 'meta is not an object'
    WHEN it IS NULL THEN 'missing meta.id'
    WHEN it = 'NULL' THEN 'null meta.id'
    WHEN it = 'OBJECT' THEN 'meta.id is an object'
    WHEN it = 'ARRAY' THEN 'meta.id is an array'
  END AS reason
  FROM fields
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

# Capture files to frames: a frame's index is the number of empty lines before it; a
# frame is complete when an empty line follows it; the text after the last LF is never
# a complete line.
FEED_CAPTURE_RECORDS_SQL = r"""
WITH f AS (
  SELECT file_name, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS l
  FROM feed_captures
), lines AS (
  SELECT file_name, unnest(l) AS line, generate_subscripts(l, 1) AS i, len(l) AS n FROM f
), complete AS (SELECT * FROM lines WHERE i < n),
framed AS (
  SELECT *, COALESCE(sum(CASE WHEN line = '' THEN 1 ELSE 0 END) OVER (
                PARTITION BY file_name ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS frame,
         sum(CASE WHEN line = '' THEN 1 ELSE 0 END) OVER (PARTITION BY file_name) AS frames
  FROM complete
)
SELECT file_name, CAST(frame AS INTEGER) AS frame,
       string_agg(regexp_replace(substr(line, 6), '^ ', ''), chr(10) ORDER BY i) AS value
FROM framed
WHERE frame < frames AND starts_with(line, 'data:')
GROUP BY file_name, frame
"""

INDEX_CHANGE_FEED_SQL = r"""
WITH recs AS (""" + FEED_CAPTURE_RECORDS_SQL + r"""),
parsed AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM recs),
fields AS (
  SELECT *, json_type(j) AS jt, json_type(j->'meta') AS mt, json_type(j->'meta'->'id') AS it,
         j->'meta'->>'id' AS id
  FROM parsed
), good AS (
  SELECT * FROM fields
  WHERE value <> '' AND j IS NOT NULL AND jt = 'OBJECT'
    AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
    AND mt = 'OBJECT' AND len(json_keys(j->'meta')) = len(list_distinct(json_keys(j->'meta')))
    AND it IS NOT NULL AND it NOT IN ('NULL', 'OBJECT', 'ARRAY')
)
SELECT id, arg_max(value, (file_name, frame)) AS doc FROM good GROUP BY id
"""
