"""Bounded-memory estimates against exact answers computed by brute force."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidelog.plans import favourite_color as fc
from tidelog.plans import word_count as wc


@pytest.fixture(scope="module")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def test_distinct_words_within_five_percent(spark, mid_dir):
    exact = wc.word_count_job(spark, mid_dir).count()
    est = wc.distinct_words_estimate_job(spark, mid_dir).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_voters_within_five_percent(spark, mid_dir):
    exact = fc.vote_pairs_job(spark, mid_dir).select("user").distinct().count()
    est = fc.distinct_voters_job(spark, mid_dir).first().voters
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_rules(spark, mid_dir):
    counts = {r.word: r["count"] for r in wc.word_count_job(spark, mid_dir).collect()}
    n = sum(counts.values())
    got = {r.word: r["count"] for r in wc.frequent_words_job(spark, mid_dir).collect()}
    must = {w for w, c in counts.items() if c * 1000 >= n}
    assert must <= set(got)
    assert all(counts[w] * 2000 >= n for w in got)
    assert all(abs(c - counts[w]) <= 0.01 * counts[w] for w, c in got.items())


def test_frequent_words_with_one_dominant_word(spark):
    # One word is a third of all tokens; the sketch must still report the rest exactly.
    words = ["the"] * 5000 + [f"w{i % 40}" for i in range(10000)]
    tokens = spark.createDataFrame([(w,) for w in words], "word STRING").repartition(8)
    got = {r.word: r["count"] for r in wc.frequent_words(tokens, share=0.01).collect()}
    assert got["the"] == 5000.0 and len(got) == 41
    assert tokens.where(F.col("word") == "w0").count() == got["w0"]
