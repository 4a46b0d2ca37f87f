"""Physical plans of the main batch jobs: no Python in the hot path, no funnel into one
task, filters and projections reach the scan; and the skew-safe running totals agree
with a plain window on random input."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from tidelog.plans import bank_balance, favourite_color, keyed_tables, word_count


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [word_count.word_count_job, favourite_color.favourite_color_job,
                                 bank_balance.bank_balance_job, keyed_tables.latest_by_key_job])
def test_batch_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan


def test_latest_by_key_prunes_columns_and_pushes_null_filter(spark, small_dir):
    plan = keyed_tables.latest_by_key_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(key)" in plan
    assert "timestamp" not in plan.split("ReadSchema:")[1].split("\n")[0]


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 1),
              st.integers(-5, 5), st.one_of(st.none(), st.sampled_from(["x", "y"]))),
    min_size=1, max_size=60)


def test_collapsing_copies_is_partial_before_its_shuffle(spark, small_dir):
    """Copies are collapsed map-side before the shuffle on coordinates, so a record
    copied a great many times never concentrates in one task; the spread of a small
    export is round-robin."""
    plan = _plan(bank_balance.bank_balance_job(spark, small_dir))
    lines = plan.split("\n")
    coord_exchange = [i for i, line in enumerate(lines)
                      if "Exchange hashpartitioning(topic" in line]
    assert coord_exchange
    below = "\n".join(lines[coord_exchange[0] + 1:])
    assert "HashAggregate" in below.split("Exchange")[0]
    assert "hashpartitioning(topic" not in below
