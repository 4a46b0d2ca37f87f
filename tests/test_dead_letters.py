"""Streams that go on past bad records, and the bitmaps that tell copies from records."""

from __future__ import annotations

import numpy as np
import pytest
from log_records import records

from tidelog.plans import bank_balance, favourite_color, indexing, word_count
from tidelog.session import new_run_dir
from tidelog.streaming import dead_letters, jobs
from tidelog.streaming.copies import first_sightings
from tidelog.streaming.sinks import run_until_caught_up

GOOD_TX = '{"name":"n","amount":%d,"time":"2026-03-02T10:00:%02dZ"}'
EVENT = '{"meta":{"id":"%s"},"v":%d}'

CASES = {
    "words": (dead_letters.WORD_COUNTS, lambda df: word_count.word_count(df, "quarantine"),
              [(None, "a b a"), ("k", None), (None, ""), (None, "b"), (None, None), (None, "c a")]),
    "votes": (dead_letters.COLOR_COUNTS, lambda df: favourite_color.favourite_color(df, "quarantine"),
              [(None, "ann,red"), (None, "bob,blue"), (None, "bob"), (None, "ann,blue"), (None, "cy,pink"), (None, ",,")]),
    "balances": (dead_letters.BALANCES, lambda df: bank_balance.bank_balance(df, "quarantine"),
                 [("x", GOOD_TX % (5, 1)), ("x", "{"), ("y", GOOD_TX % (7, 2)), ("x", GOOD_TX % (1, 3)), ("z", ""), (None, "[]")]),
    "events": (dead_letters.DOCUMENTS, lambda df: indexing.event_documents(df, "quarantine"),
               [(None, EVENT % ("a", 1)), (None, EVENT % ("b", 2)), (None, '{"meta":1}'), (None, EVENT % ("a", 3)), (None, None), (None, "[]")]),
}


def test_bitmaps_tell_first_copies():
    seen, known = b"", set()
    for offsets in ([5, 5, 70, 0], [70, 71], [65_535, 5, 65_535, 1], []):
        new, seen = first_sightings(np.array(offsets, np.int64), seen)
        for offset, is_new in zip(offsets, new):
            assert is_new == (offset not in known)
            known.add(offset)
    assert len(seen) == 8_192


def test_streams_share_a_dead_letter_table_across_a_crash(spark):
    root, expected = new_run_dir(spark, "test-dead-letters"), set()
    for name, (result, batch_result, rows) in CASES.items():
        log = records(spark, rows, topic=name)
        source, out, dead = f"{root}/{name}/in", f"{root}/{name}/out", f"{root}/dead"
        for part in ("offset < 3", "offset >= 1", "offset < 6"):  # copies within and between files
            log.where(part).union(log.where("offset = 1")).coalesce(1).write.mode("append").parquet(source)
        writer, crashed = dead_letters.dead_letter_writer(result, out, dead, name), []

        def crash_between_writes(batch, batch_id):
            if batch_id == 1 and not crashed:
                crashed.append(batch_id)
                broken = result._replace(part=lambda good: 1 / 0)  # made up for the test
                dead_letters.dead_letter_writer(broken, out, dead, name)(batch, batch_id)
            writer(batch, batch_id)

        start = lambda: run_until_caught_up(dead_letters.start_past_bad_records(
            spark, source, result, f"{root}/{name}/checkpoint", out, dead, name, files_per_batch=1, write_batch=crash_between_writes))
        with pytest.raises(Exception):
            start()
        start()
        found = dead_letters.running_result(spark, result, out).collect()
        assert sorted(map(tuple, found)) == sorted(map(tuple, batch_result(log).collect()))
        checked = result.check(log).where("reason is not null").select(dead_letters.DEAD_LETTER_COLUMNS)
        expected |= set(map(tuple, checked.collect()))
    letters = list(map(tuple, dead_letters.read_dead_letters(spark, f"{root}/dead").collect()))
    assert len(letters) == len(expected) == 10 and set(letters) == expected


def test_state_is_one_row_per_block_of_offsets(spark):
    root = new_run_dir(spark, "test-copies")
    log = spark.range(150_000).selectExpr("cast(null as string) key", "'w' value", "'t' topic", "0 partition", "id offset",
                                          "timestamp_seconds(id) timestamp")
    log.union(log.where("offset % 2 = 0")).write.parquet(f"{root}/in")
    query = run_until_caught_up(jobs.start_word_count(spark, f"{root}/in", f"{root}/checkpoint", f"{root}/out"))
    assert [tuple(row) for row in jobs.word_count_snapshot(spark, f"{root}/out").collect()] == [("w", 150_000)]
    blocks = [operator["numRowsTotal"] for operator in query.recentProgress[0]["stateOperators"]
              if "WithState" in operator["operatorName"] or "GroupState" in operator["operatorName"]]
    assert sum(blocks) == 3
