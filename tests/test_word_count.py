"""Tokenising and word counts: fixture lines, changelog laws and wire records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from log_records import records
from tidelog.functions.text import word_tokens
from tidelog.functions.wire import bytes_to_long
from tidelog.plans import word_count as wc

LINES = [
    ("Spark spark STREAMS", ["spark", "spark", "streams"]),
    ("hello, world!", ["hello", "world"]),
    (" lead", ["", "lead"]),
    ("", [""]),
    ("!!!", []),
    ("it's a_b 42", ["it", "s", "a_b", "42"]),
    ("café über", ["caf", "ber"]),
    ("\ttab\tthen  spaces  ", ["", "tab", "then", "spaces"]),
    ("Ωμέγα word", ["", "word"]),
]


@pytest.mark.parametrize("line,tokens", LINES)
def test_tokens(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "v STRING").select(word_tokens(F.col("v"))).first()[0]
    assert got == tokens


def test_word_count_fixture(spark):
    df = records(spark, [(None, line) for line, _ in LINES[:7]])
    counts = {r.word: r["count"] for r in wc.word_count(df).collect()}
    assert counts["spark"] == 2 and counts[""] == 2
    assert all(c == 1 for w, c in counts.items() if w not in ("spark", ""))
    assert sum(counts.values()) == sum(len(t) for _, t in LINES[:7])


def test_null_line_fails_by_default(spark):
    df = records(spark, [(None, "a b"), (None, None)])
    with pytest.raises(Exception, match="null value"):
        wc.word_count(df).collect()


def test_null_line_quarantined(spark):
    df = records(spark, [(None, "a b"), ("k", None)])
    assert {r.word: r["count"] for r in wc.word_count(df, "quarantine").collect()} == {"a": 1, "b": 1}
    bad = wc.line_quarantine(df).collect()
    assert [(r.offset, r.key, r.reason) for r in bad] == [(1, "k", "null value")]


@pytest.mark.parametrize("chunking", [{"bucket_seconds": 1}, {"chunk_rows": 2}])
def test_changelog_last_value_is_count(spark, chunking):
    df = records(spark, [(None, "a b a"), (None, "b"), (None, ""), (None, "A")])
    log = wc.word_count_changelog(df, **chunking).collect()
    assert [(r.offset, r.position, r.word, r["count"]) for r in sorted(log, key=lambda r: (r.offset, r.position))] == [
        (0, 0, "a", 1), (0, 1, "b", 1), (0, 2, "a", 2), (1, 0, "b", 2), (2, 0, "", 1), (3, 0, "a", 3)]


def test_count_records_are_big_endian_longs(spark):
    counts = spark.createDataFrame([("w", 2), ("x", 300)], "word STRING, count BIGINT")
    rec = wc.count_records(counts)
    got = {r.key: bytes(r.value) for r in rec.collect()}
    assert got["w"].hex() == "0000000000000002"
    assert {r.key: r.n for r in rec.select("key", bytes_to_long(F.col("value")).alias("n")).collect()} == {"w": 2, "x": 300}


def test_top_words_order_and_ties(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word STRING, count BIGINT")
    got = [(r.rank, r.word) for r in wc.top_words(counts, 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_frequent_words_exact_threshold(spark):
    # 1000 tokens: "hot" 10 times (exactly 1%), "warm" 9 times, the rest unique words.
    words = ["hot"] * 10 + ["warm"] * 9 + [f"w{i}" for i in range(981)]
    tokens = spark.createDataFrame([(w,) for w in words], "word STRING")
    got = {r.word: r["count"] for r in wc.frequent_words(tokens, share=0.01).collect()}
    assert got == {"hot": 10.0}


def test_word_count_matches_sql(spark, small_dir):
    import duckdb
    con = duckdb.connect()
    con.sql(f"CREATE VIEW word_lines AS SELECT * FROM '{small_dir}/word_lines.parquet'")
    expected = sorted(con.sql(wc.WORD_COUNT_SQL).fetchall())
    got = sorted(tuple(r) for r in wc.word_count_job(spark, small_dir).collect())
    assert got == expected
