"""Laws of keyed tables on random logs with deletions, several partitions and copies."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from log_records import RECORD_DDL
from tidelog.operators.tables import compact_log, count_by_current_value, latest_by_key
from tidelog.plans.keyed_tables import value_count_changelog

logs = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3", "K1", None]),
              st.one_of(st.none(), st.sampled_from(["red", "Red", "", "blue"])),
              st.booleans()),
    min_size=1, max_size=40)


def _frame(spark, rows):
    import datetime as dt
    out = []
    for i, (key, value, copy) in enumerate(rows):
        part = 0 if key in (None, "k1", "k3") else 1  # a key always lands in one partition
        rec = (key, value, "log", part, i, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=(7 * i) % 13))
        out.append(rec)
        if copy:
            out.append(rec)  # the export delivered this record twice
    return spark.createDataFrame(out, RECORD_DDL)


def _replay(rows):
    state = {}
    for key, value, _ in rows:
        if key is None:
            continue
        if value is None:
            state.pop(key, None)
        else:
            state[key] = value
    return state


@settings(max_examples=12, deadline=None)
@given(rows=logs)
def test_keyed_table_laws(spark, rows):
    df = _frame(spark, rows)
    expected = _replay(sorted(rows, key=lambda r: 0))  # offsets follow list order per key
    latest = {r.key: r.value for r in latest_by_key(df).collect()}
    assert latest == expected
    assert {r.key: r.value for r in latest_by_key(compact_log(df)).collect()} == latest
    counts = {r.value: r["count"] for r in count_by_current_value(df).collect()}
    assert sum(counts.values()) == len(latest)
    ever = {v for k, v, _ in rows if k is not None and v is not None}
    assert set(counts) == ever
    last = {}
    for r in sorted(value_count_changelog(df.dropDuplicates(["topic", "partition", "offset"]),
                                          chunk_offsets=4).collect(),
                    key=lambda r: (r.partition, r.offset, r.step)):
        last[r.value] = r["count"]
    assert last == counts
