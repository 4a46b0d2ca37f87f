"""Keyed tables, regrouping with retractions, and the favourite-colour job."""

from __future__ import annotations

import pytest

from log_records import records
from tidelog.operators.tables import compact_log, count_by_current_value, latest_by_key
from tidelog.plans import favourite_color as fc
from tidelog.plans import keyed_tables as kt

VOTES = ["stephane,blue", "john,green", "stephane,red", "alice,red", "john,yellow", "john,RED",
         "john, red", "alice,red", "kim,green,extra", ",red", "lee,,red"]


def test_favourite_color_fixture(spark):
    df = records(spark, [(None, v) for v in VOTES])
    after3 = {r.color: r["count"] for r in fc.favourite_color(df.where("offset <= 3")).collect()}
    assert after3 == {"blue": 0, "green": 1, "red": 2}
    final = {r.color: r["count"] for r in fc.favourite_color(df).collect()}
    assert final == {"blue": 0, "green": 2, "red": 3}


@pytest.mark.parametrize("chunking", [{"bucket_seconds": 2}, {"chunk_rows": 3}, {}])
def test_favourite_color_changelog_fixture(spark, chunking):
    df = records(spark, [(None, v) for v in VOTES])
    log = fc.favourite_color_changelog(df, **chunking).collect()
    got = [(r.offset, r.step, r.color, r["count"]) for r in sorted(log, key=lambda r: (r.offset, r.step))]
    assert got == [(0, 1, "blue", 1), (1, 1, "green", 1), (2, 0, "blue", 0), (2, 1, "red", 1),
                   (3, 1, "red", 2), (7, 0, "red", 1), (7, 1, "red", 2), (8, 1, "green", 2),
                   (9, 1, "red", 3)]


# Malformed vote lines, made up for the test.
@pytest.mark.parametrize("bad", ["lee", "lee,", "lee,,", "", None])
def test_bad_votes(spark, bad):
    df = records(spark, [(None, "a,red"), (None, bad)])
    with pytest.raises(Exception, match="bad record"):
        fc.favourite_color(df).collect()
    assert [r.offset for r in fc.vote_quarantine(df).collect()] == [1]


def test_filter_before_upsert(spark):
    df = records(spark, [(None, "u,red"), (None, "u,purple")])
    assert {r.color: r["count"] for r in fc.favourite_color(df).collect()} == {"red": 1}
    assert [(r.user, r.color) for r in fc.current_colors(fc.kept_votes(df)).collect()] == [("u", "red")]


CHANGELOG = [("a", "x"), ("b", "y"), ("a", None), (None, "z"), ("c", "x"), ("c", None), ("c", "y")]


def test_latest_by_key_with_deletes(spark):
    df = records(spark, CHANGELOG)
    assert sorted(tuple(r) for r in latest_by_key(df).collect()) == [("b", "y"), ("c", "y")]


def test_counts_keep_zero_rows(spark):
    df = records(spark, CHANGELOG)
    assert {r.value: r["count"] for r in count_by_current_value(df).collect()} == {"x": 0, "y": 2}


def test_compacted_log_reads_as_table(spark):
    df = records(spark, CHANGELOG)
    compacted = compact_log(df)
    assert compacted.count() == 3
    assert sorted(tuple(r) for r in latest_by_key(compacted).collect()) == sorted(
        tuple(r) for r in latest_by_key(df).collect())


def test_value_changelog_last_rows_give_counts(spark):
    df = records(spark, CHANGELOG)
    log = kt.value_count_changelog(df, chunk_offsets=2).collect()
    last = {}
    for r in sorted(log, key=lambda r: (r.partition, r.offset, r.step)):
        last[r.value] = r["count"]
    assert last == {"x": 0, "y": 2}
    steps = [(r.offset, r.step, r.value, r["count"]) for r in sorted(log, key=lambda r: (r.offset, r.step))]
    assert steps == [(0, 1, "x", 1), (1, 1, "y", 1), (2, 0, "x", 0), (4, 1, "x", 1), (5, 0, "x", 0),
                     (6, 1, "y", 2)]


def test_favourite_color_matches_sql(spark, small_dir):
    import duckdb
    con = duckdb.connect()
    con.sql(f"CREATE VIEW color_votes AS SELECT * FROM '{small_dir}/color_votes.parquet'")
    for job, sql in ((fc.favourite_color_job, fc.FAVOURITE_COLOR_SQL),
                     (fc.favourite_color_changelog_job, fc.FAVOURITE_COLOR_CHANGELOG_SQL)):
        assert sorted(tuple(r) for r in job(spark, small_dir).collect()) == sorted(con.sql(sql).fetchall())
