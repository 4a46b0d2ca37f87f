"""Streams equal batch results across micro-batches and restarts."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from log_records import records
from tidelog.plans import favourite_color as fc
from tidelog.plans import word_count as wc
from tidelog.session import new_run_dir
from tidelog.streaming import jobs, state
from tidelog.streaming.sinks import run_until_caught_up


def _stage(df, folder, parts):
    """Write slices of a record frame as files, one per micro-batch, in offset order."""
    for lo, hi in parts:
        df.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1) \
          .write.mode("append").parquet(folder)


def test_word_count_stream_with_restart(spark):
    lines = [(None, f"w{i % 5} common {'x' * (i % 3)}") for i in range(30)]
    df = records(spark, lines)
    root = new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
    src, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    _stage(df, src, [(0, 10), (10, 20)])
    run_until_caught_up(jobs.start_word_count(spark, src, ckpt, out))
    _stage(df.unionByName(df.where("offset < 12")), src, [(20, 30)])  # more data plus copies
    _stage(df.where("offset < 12"), src, [(0, 12)])
    run_until_caught_up(jobs.start_word_count(spark, src, ckpt, out))
    streamed = sorted(tuple(r) for r in jobs.word_count_snapshot(spark, out).collect())
    batch = sorted(tuple(r) for r in wc.word_count(df).collect())
    assert streamed == batch


def test_stream_changelog_lists_updates_per_batch(spark):
    from tidelog.streaming.sinks import batch_changelog, read_batches
    df = records(spark, [(None, "a"), (None, "a b"), (None, "b")])
    root = new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
    src, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    _stage(df, src, [(0, 1), (1, 2), (2, 3)])
    run_until_caught_up(jobs.start_word_count(spark, src, ckpt, out, files_per_batch=1))
    log = batch_changelog(read_batches(spark, out, "word STRING, count BIGINT")).collect()
    assert [(r.batch_id, r.word, r["count"]) for r in sorted(log, key=lambda r: (r.batch_id, r.word))] == [
        (0, "a", 1), (1, "a", 2), (1, "b", 1), (2, "b", 2)]


def test_favourite_color_stream_keeps_retractions(spark):
    votes = ["stephane,blue", "john,green", "stephane,red", "alice,red", "john,yellow",
             "alice,red", "kim,green,extra", ",red"]
    df = records(spark, [(None, v) for v in votes])
    root = new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
    src, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    _stage(df, src, [(0, 2), (2, 5)])
    run_until_caught_up(jobs.start_favourite_color(spark, src, ckpt, out))
    _stage(df, src, [(5, 8)])
    run_until_caught_up(jobs.start_favourite_color(spark, src, ckpt, out))
    streamed = {r.color: r["count"] for r in jobs.favourite_color_snapshot(spark, out).collect()}
    assert streamed == {r.color: r["count"] for r in fc.favourite_color(df).collect()}
    assert streamed == {"blue": 0, "green": 2, "red": 3}


def _regroup_entries(query):
    """The most entries that the regrouping state of a stream has held."""
    return max(op["numRowsTotal"] for progress in query.recentProgress for op in progress["stateOperators"]
               if op["operatorName"] == "applyInPandasWithState")


def test_regrouping_state_has_no_entry_per_user(spark, monkeypatch):
    monkeypatch.setattr(state, "BUCKETS", 8)
    votes = [(None, f"user{i * 7 % 60},{('blue', 'green', 'red')[i * i % 5 % 3]}") for i in range(200)]
    df = records(spark, votes)
    root = new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
    src, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    _stage(df, src, [(0, 200)])
    query = run_until_caught_up(jobs.start_favourite_color(spark, src, ckpt, out))
    assert 1 < _regroup_entries(query) <= 8
    streamed = {r.color: r["count"] for r in jobs.favourite_color_snapshot(spark, out).collect()}
    assert streamed == {r.color: r["count"] for r in fc.favourite_color(df).collect()}
    assert sum(streamed.values()) == 60


def test_restart_finds_users_in_shared_state_entries(spark, monkeypatch):
    monkeypatch.setattr(state, "BUCKETS", 8)
    votes = [(None, f"user{i * 7 % 60},{('blue', 'green', 'red')[i * i % 5 % 3]}") for i in range(200)]
    df = records(spark, votes)
    root = new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
    src, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    for part in ((0, 90), (60, 200)):  # the second run gets 30 votes again
        _stage(df, src, [part])
        query = run_until_caught_up(jobs.start_favourite_color(spark, src, ckpt, out))
        assert 1 < _regroup_entries(query) <= 8
        streamed = {r.color: r["count"] for r in jobs.favourite_color_snapshot(spark, out).collect()}
        assert streamed == {r.color: r["count"] for r in fc.favourite_color(df.where(F.col("offset") < part[1])).collect()}


def test_indexer_replay_after_crash(spark):
    df = records(spark, [(None, '{"meta":{"id":"%s"},"v":%d}' % ("ab"[i % 2], i)) for i in range(6)])
    root = new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
    src, ckpt, store, metrics = (f"{root}/{n}" for n in ("src", "ckpt", "store", "metrics"))
    _stage(df, src, [(0, 3), (3, 6)])
    writer = jobs.index_batch_writer(store, metrics)
    crashed = []

    def crash_once(batch, batch_id):
        writer(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("crash between write and commit")  # made up for the test

    try:
        run_until_caught_up(jobs.start_indexer(spark, src, ckpt, store, metrics, write_batch=crash_once,
                                              files_per_batch=1))
    except Exception:
        run_until_caught_up(jobs.start_indexer(spark, src, ckpt, store, metrics, write_batch=crash_once,
                                              files_per_batch=1))
    got = {r.id: r.doc for r in jobs.indexed_store(spark, None, store).collect()}
    assert got == {"a": '{"meta":{"id":"a"},"v":4}', "b": '{"meta":{"id":"b"},"v":5}'}
    assert sorted(r.received for r in jobs.index_metrics(spark, metrics).collect()) == [3, 3]


def test_bounded_copy_window_still_collapses_near_copies(spark):
    df = records(spark, [(None, "a b"), (None, "b")])
    root = new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
    src, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    _stage(df, src, [(0, 2)])
    _stage(df, src, [(0, 2)])  # the same records delivered again
    run_until_caught_up(jobs.start_word_count(spark, src, ckpt, out, copy_window="1 hour"))
    assert {r.word: r["count"] for r in jobs.word_count_snapshot(spark, out).collect()} == {"a": 1, "b": 2}


def test_late_record_counts_and_copy_in_the_window_does_not(spark):
    root = new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
    src, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    df = records(spark, [(None, "first"), (None, "late")])
    late = df.where("offset = 1").withColumn("timestamp", F.expr("timestamp - interval 5 hours"))
    for arriving in (df.where("offset = 0"), late.union(df.where("offset = 0"))):
        arriving.write.mode("append").parquet(src)
        run_until_caught_up(jobs.start_word_count(spark, src, ckpt, out, copy_window="1 hour"))
    assert {r.word: r["count"] for r in jobs.word_count_snapshot(spark, out).collect()} == {"first": 1, "late": 1}


def test_stream_bulk_sender_skips_empty_and_sends_last_versions(spark):
    df = records(spark, [(None, '{"meta":{"id":"a"},"v":1}'), (None, '{"meta":{"id":"a"},"v":2}')])
    root = new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
    src, ckpt = f"{root}/src", f"{root}/ckpt"
    _stage(df, src, [(0, 2)])
    sent_dir = f"{root}/sent"

    def sender(body):
        # Records each request body in a file so the test can read what was sent.
        import os
        os.makedirs(sent_dir, exist_ok=True)
        with open(f"{sent_dir}/{uuid.uuid4().hex}", "w") as fh:
            fh.write(body)
        return [{"index": {"status": 200}} for _ in range(body.count("\n") // 2)]

    created = []
    writer = jobs.bulk_send_writer(sender, "wikimedia", create_index=created.append)
    run_until_caught_up(jobs.start_indexer(spark, src, ckpt, None, None, write_batch=writer))
    import os
    bodies = [open(f"{sent_dir}/{f}").read() for f in os.listdir(sent_dir)]
    assert bodies == ['{"index":{"_index":"wikimedia","_id":"a"}}\n{"meta":{"id":"a"},"v":2}\n']
    assert created == ["wikimedia"]
