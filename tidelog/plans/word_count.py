"""Word count: how often has each word appeared in the text log so far?

Lines are tokenised with ``word_tokens`` (lower-case, split at runs of anything but
ASCII letters, digits and underscore), and words are counted for all time. A null
line is a bad record. Plans: copies of a record are collapsed on their coordinates,
tokens are exploded in the scan stage and counted with map-side partial counts, so
frequent words never concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.text import word_runs, word_tokens
from tidelog.functions.times import utc_day
from tidelog.functions.wire import long_to_bytes
from tidelog.operators.aggregates import count_by_key
from tidelog.operators.bad_records import QUARANTINE, bad_records, good_records
from tidelog.operators.estimates import distinct_estimate
from tidelog.operators.running import balanced_time_chunks, running_totals, time_bucket
from tidelog.operators.transforms import flat_map_values, select_key
from tidelog.plans import table_path
from tidelog.session import cut_lineage
from tidelog.sources.records import TIME_ORDER, distinct_records, read_records
from tidelog.sources.sinks import published

WORD_LOG = "word_lines"


def checked_lines(records: DataFrame) -> DataFrame:
    """Records with a ``reason`` for those that cannot be tokenised (null value)."""
    return records.withColumn("reason", F.when(F.col("value").isNull(), F.lit("null value")))


def line_quarantine(records: DataFrame) -> DataFrame:
    """Bad text records: ``(partition, offset, key, reason)``."""
    return bad_records(checked_lines(records)).select("partition", "offset", "key", "reason")


def tokenize(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """One row per token: record coordinates, ``position`` in the line and ``word``."""
    lines = good_records(checked_lines(records), on_error)
    return lines.select("topic", "partition", "offset", "timestamp",
                        F.posexplode(word_tokens(F.col("value"))).alias("position", "word"))


def words(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """One row per token, word only (the cheapest input for counting)."""
    lines = good_records(checked_lines(records), on_error)
    return lines.select(F.explode(word_tokens(F.col("value"))).alias("word"))


def word_count(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """``(word, count)`` over all good records; works on streams in update mode.

    Each line becomes one record per token (the token as value), re-keyed by the token
    and counted per key.
    """
    lines = good_records(checked_lines(records), on_error).select("key", "value")
    tokens = flat_map_values(lines, word_tokens(F.col("value")))
    by_word = select_key(tokens, F.col("value"))
    return count_by_key(by_word).withColumnRenamed("key", "word")


def word_count_changelog(records: DataFrame, on_error: str = "fail",
                         bucket_seconds: int | None = None,
                         chunk_rows: int = 1_000_000) -> DataFrame:
    """Every successive count of every word: one row per token, records taken in
    (timestamp, partition, offset) order and tokens by position.

    A hot word's running count is computed per time chunk plus the totals of earlier
    chunks (``running_totals``), so it is spread over many tasks. Chunks hold about
    ``chunk_rows`` tokens each (cut at quantiles of record time), or span
    ``bucket_seconds`` when that is given.
    """
    toks = cut_lineage(tokenize(records, on_error))
    if bucket_seconds:
        chunked, bucket = toks, time_bucket(bucket_seconds)
    else:
        chunked, bucket = balanced_time_chunks(toks, chunk_rows)(toks), F.col("__time_chunk")
    counted = running_totals(chunked, ["word"], [*TIME_ORDER, "position"], bucket,
                             sums={"count": F.lit(1).cast("bigint")}, checkpoint=False)
    return counted.select("partition", "offset", F.col("position").cast("int").alias("position"),
                          "word", "count")


def count_records(counts: DataFrame) -> DataFrame:
    """Output log records: key the word, value its count as an 8-byte big-endian long."""
    return counts.select(F.col("word").alias("key"), long_to_bytes(F.col("count")).alias("value"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``(rank, word, count)``, ties broken by word.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own top ``k``
    and only those rows reach the final merge.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    # Ranking the at most k rows left; a window over them is one small task.
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def trending_words(tokens: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's ``k`` words whose count rose most over the day before:
    ``(day, rank, word, count, rise)``, ties broken by word.

    A word has one row per day when its days are compared, and every task keeps its own best
    ``k`` words of a day before they are ranked.
    """
    daily = tokens.groupBy(utc_day(F.col("timestamp")).alias("day"), "word").agg(F.count("*").alias("count"))
    days = Window.partitionBy("word").orderBy("day")
    before = F.when(F.lag("day").over(days) == F.date_sub("day", 1), F.lag("count").over(days))
    risen = daily.withColumn("rise", F.col("count") - F.coalesce(before, F.lit(0))).where(F.col("rise") > 0)
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "word"))
    return risen.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "word", "count", "rise")


def word_phrases(records: DataFrame, k: int = 100, least: int = 5, on_error: str = "fail") -> DataFrame:
    """The ``k`` strongest phrases ``(first, second, count, score)``: pairs of words that stand side by side
    at least ``least`` times, and more often than chance would have it.

    ``score`` is the log-likelihood ratio of the two words being independent. Pairs are counted once,
    map-side first; how often a word starts or ends a pair is summed from these counts.
    """
    runs = good_records(checked_lines(records), on_error).select(F.explode(word_runs(F.col("value"))).alias("run"))
    runs = runs.where(F.size("run") > 1)
    pair = F.explode(F.arrays_zip(F.expr("slice(run, 1, size(run) - 1)").alias("first"),
                                  F.expr("slice(run, 2, size(run) - 1)").alias("second")))
    counts = cut_lineage(runs.select(pair.alias("pair")).groupBy(
        F.col("pair")["first"].alias("first"), F.col("pair")["second"].alias("second")).agg(F.count("*").alias("count")))
    total = F.lit(counts.agg(F.sum("count")).first()[0] or 0)
    starts, ends = (counts.groupBy(side).agg(F.sum("count").alias(name)) for side, name in (("first", "r"), ("second", "s")))
    c, r, s = F.col("count"), F.col("r"), F.col("s")
    wide = lambda count: count.cast("decimal(19,0)")
    h = lambda x: F.when(x > 0, x * F.ln(x)).otherwise(0.0)
    ratio = 2 * (h(c) + h(r - c) + h(s - c) + h(total - r - s + c) + h(total) - h(r) - h(total - r) - h(s) - h(total - s))
    frequent = counts.where(c >= least).join(starts, "first").join(ends, "second")
    return (frequent.where(wide(c) * wide(total) > wide(r) * wide(s))
            .select("first", "second", "count", F.round(ratio, 6).alias("score"))
            .orderBy(F.desc("score"), "first", "second").limit(k))


def distinct_words_estimate(tokens: DataFrame) -> DataFrame:
    """One row: the estimated number of distinct words (HyperLogLog++, 1% rsd)."""
    return distinct_estimate(tokens, F.col("word"), "distinct_words")


def frequent_words(tokens: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Bounded memory: a frequent-items sketch (support ``share / 2``, so at most
    ``2 / share`` candidates) finds every word at or above the threshold; the
    candidates, a list of proven size, are broadcast to count them exactly in a
    second pass, which counts all other tokens under one null group. The total comes
    from that small table (at most ``2 / share + 1`` rows), so the log is read twice.
    """
    sketch = tokens.stat.freqItems(["word"], share / 2)
    candidates = sketch.select(F.explode(F.col("word_freqItems")).alias("word")).distinct()
    marked = tokens.join(F.broadcast(candidates.withColumn("__cand", F.lit(True))), "word", "left")
    grouped = (marked.groupBy(F.when(F.col("__cand"), F.col("word")).alias("word"))
               .agg(F.count("*").alias("count")))
    # One task over the bounded table of candidate counts.
    with_total = grouped.withColumn("__total", F.sum("count").over(Window.partitionBy()))
    return (with_total.where(F.col("word").isNotNull() & (F.col("count") >= F.col("__total") * F.lit(share)))
            .select("word", F.col("count").cast("double").alias("count")))


# ---- jobs over a data folder -------------------------------------------------------

def word_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_records(spark, table_path(data_dir, WORD_LOG)))


def word_count_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    """Final word-count table of the text log."""
    return word_count(word_log(spark, data_dir), on_error)


def tokenize_lines_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return tokenize(word_log(spark, data_dir), on_error).select(
        "partition", "offset", F.col("position").cast("int").alias("position"), "word")


def word_count_changelog_job(spark: SparkSession, data_dir: str,
                             on_error: str = QUARANTINE) -> DataFrame:
    return word_count_changelog(word_log(spark, data_dir), on_error)


def word_count_records_job(spark: SparkSession, data_dir: str,
                           on_error: str = QUARANTINE) -> DataFrame:
    return published(count_records(word_count_job(spark, data_dir, on_error)), "word-count-output")


def top_words_job(spark: SparkSession, data_dir: str, k: int = 100,
                  on_error: str = QUARANTINE) -> DataFrame:
    return top_words(word_count_job(spark, data_dir, on_error), k)


def trending_words_job(spark: SparkSession, data_dir: str, k: int = 10, on_error: str = QUARANTINE) -> DataFrame:
    lines = distinct_records(read_records(spark, table_path(data_dir, WORD_LOG)))
    return trending_words(tokenize(lines, on_error), k)


def word_phrases_job(spark: SparkSession, data_dir: str, k: int = 100, on_error: str = QUARANTINE) -> DataFrame:
    return word_phrases(word_log(spark, data_dir), k, on_error=on_error)


def distinct_words_estimate_job(spark: SparkSession, data_dir: str,
                                on_error: str = QUARANTINE) -> DataFrame:
    # Copies cannot change a distinct count, so they need no shuffle here.
    return distinct_words_estimate(words(read_records(spark, table_path(data_dir, WORD_LOG)), on_error))


def frequent_words_job(spark: SparkSession, data_dir: str, share: float = 0.001,
                       on_error: str = QUARANTINE) -> DataFrame:
    return frequent_words(words(word_log(spark, data_dir), on_error), share)


def word_line_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_quarantine(word_log(spark, data_dir))


def text_records(texts: DataFrame, text_col: str, offset_col: str, topic: str = "texts") -> DataFrame:
    """A table of texts as text records: value = the text, offset = an id column."""
    return texts.select(F.lit(None).cast("string").alias("key"), F.col(text_col).alias("value"),
                        F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                        F.col(offset_col).cast("bigint").alias("offset"),
                        F.lit(None).cast("timestamp").alias("timestamp"))


# Equivalent SQL (DuckDB), used by the tests, for the final word counts over the view ``word_lines``.
# Tokens: every maximal run of word characters in the lower-cased line, plus one empty
# word for an empty line or a line that starts with a separator and holds a word character.
WORD_COUNT_SQL = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") value FROM word_lines
), good AS (SELECT lower(value) AS v FROM recs WHERE value IS NOT NULL),
toks AS (
  SELECT unnest(regexp_extract_all(v, '[a-z0-9_]+')) AS word FROM good
  UNION ALL
  SELECT '' AS word FROM good
  WHERE v = '' OR (regexp_matches(v, '^[^a-z0-9_]') AND regexp_matches(v, '[a-z0-9_]'))
)
SELECT word, count(*)::BIGINT AS count FROM toks GROUP BY word
"""

TOP_WORDS_SQL = r"""
WITH wc AS (""" + WORD_COUNT_SQL + r""")
SELECT (row_number() OVER (ORDER BY count DESC, word ASC))::INT AS rank, word, count
FROM wc ORDER BY count DESC, word ASC LIMIT 100
"""

TOKENIZE_LINES_SQL = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", value FROM word_lines
), good AS (SELECT "partition", "offset", lower(value) AS v FROM recs WHERE value IS NOT NULL),
lead AS (
  SELECT "partition", "offset", v,
         (v = '' OR (regexp_matches(v, '^[^a-z0-9_]') AND regexp_matches(v, '[a-z0-9_]')))::INT AS e
  FROM good
), toks AS (
  SELECT "partition", "offset", e, unnest(regexp_extract_all(v, '[a-z0-9_]+')) AS word,
         generate_subscripts(regexp_extract_all(v, '[a-z0-9_]+'), 1) AS i
  FROM lead
)
SELECT "partition", "offset", (i - 1 + e)::INT AS position, word FROM toks
UNION ALL
SELECT "partition", "offset", 0 AS position, '' AS word FROM lead WHERE e = 1
"""

WORD_COUNT_CHANGELOG_SQL = r"""
WITH toks AS (""" + TOKENIZE_LINES_SQL + r"""),
recs AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp" FROM word_lines)
SELECT t."partition", t."offset", t.position, t.word,
       (count(*) OVER (PARTITION BY t.word ORDER BY r."timestamp", t."partition", t."offset", t.position
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS count
FROM toks t JOIN recs r USING ("partition", "offset")
"""

WORD_COUNT_RECORDS_SQL = r"""
WITH wc AS (""" + WORD_COUNT_SQL + r""")
SELECT word AS key, unhex(lpad(printf('%X', count), 16, '0'))::BLOB AS value FROM wc
"""

WORD_LINE_QUARANTINE_SQL = r"""
SELECT DISTINCT "partition", "offset", key, 'null value' AS reason
FROM word_lines WHERE value IS NULL
"""
