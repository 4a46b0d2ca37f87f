"""Change feeds, document ids, upserts, lookups, bulk requests and capture files."""

from __future__ import annotations

import pytest

from log_records import records
from tidelog.plans import indexing as ix
from tidelog.sources.text_files import complete_lines

# A small server-sent-event capture, made up for the test.
FEED = (":keep-alive\n\n"
        "event: message\n"
        'data: {"meta":{"id":"a"},"title":"first","extra":1}\n\n'
        'data: {"meta":{"id":7},\n'
        'data: "title":"two lines"}\n\n'
        'data: {"meta":{"id":"a"},"title":"second"}\n\n'
        'data: {"meta":{"id":"b"},"title":"unfinished"}\n')


def captures(spark, body, name="f1.sse"):
    return spark.createDataFrame([(name, body)], "file_name STRING, body STRING")


def test_feed_documents_last_version_wins(spark):
    docs = {r.id: r.doc for r in ix.feed_documents(captures(spark, FEED)).collect()}
    assert docs == {"a": '{"meta":{"id":"a"},"title":"second"}',
                    "7": '{"meta":{"id":7},\n"title":"two lines"}'}


# Malformed change events, made up for the test.
@pytest.mark.parametrize("value", ["{}", '{"meta":{"id":null}}', '{"meta":{"id":{"x":1}}}',
                                   '{"meta":{"id":[1]}}', '{"meta":1}', "", None, "{", "[1]"])
def test_bad_change_events(spark, value):
    df = records(spark, [(None, '{"meta":{"id":"ok"}}'), (None, value)])
    with pytest.raises(Exception, match="bad record"):
        ix.event_documents(df).collect()
    assert [r.offset for r in ix.event_quarantine(df).collect()] == [1]


def test_upsert_replay_changes_nothing(spark):
    store = spark.createDataFrame([("x", "old-x"), ("a", "old-a")], "id STRING, doc STRING")
    df = records(spark, [(None, '{"meta":{"id":"a"},"v":1}'), (None, '{"meta":{"id":"a"},"v":2}'),
                         (None, '{"meta":{"id":true}}')])
    once = ix.index_change_records(df, store)
    twice = ix.index_change_records(df, once)
    expected = {"x": "old-x", "a": '{"meta":{"id":"a"},"v":2}', "true": '{"meta":{"id":true}}'}
    assert {r.id: r.doc for r in once.collect()} == expected
    assert {r.id: r.doc for r in twice.collect()} == expected


def test_coordinate_ids(spark):
    df = records(spark, [(None, '{"a":1}'), (None, '{"a":1}'), (None, "[]")], topic="t")
    got = {r.id for r in ix.coordinate_documents(df, "quarantine").collect()}
    assert got == {"t_0_0", "t_0_1"}


def test_run_totals(spark):
    df = records(spark, [(None, '{"meta":{"id":"a"}}'), (None, '{"meta":{"id":"a"}}'), (None, None)])
    r = ix.run_totals(df).first()
    assert (r.received, r.bad, r.written, r.documents) == (3, 1, 2, 1)


def test_complete_lines(spark):
    files = spark.createDataFrame([("foo\r\nbar\n\nlast",), ("only-partial",)], "body STRING")
    assert sorted(r.line for r in complete_lines(files).collect()) == ["", "bar", "foo"]


def test_ids_are_kept_as_written(spark):
    ids = ["7.0", "1.50", "1e3", "12", "true"]
    df = records(spark, [(None, '{"meta":{"id":%s}}' % i) for i in ids] + [(None, '{"meta":{"id":"a"}} x')])
    assert {r.id for r in ix.bulk_requests(df, "w", on_error="quarantine").collect()} == set(ids)
