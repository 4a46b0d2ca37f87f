"""Stateless record transforms keep the record coordinates."""

from __future__ import annotations

from pyspark.sql import functions as F

from log_records import records
from tidelog.operators.aggregates import count_by_key
from tidelog.operators.transforms import (filter_records, filter_values_in, flat_map_values,
                                          map_key_value, map_values, select_key)


def test_transform_chain(spark):
    df = records(spark, [(None, "Red Blue"), ("x", "blue"), (None, None)])
    lowered = map_values(df, F.lower("value"))
    split = flat_map_values(lowered, F.split("value", " "), position="position")
    assert sorted((r.offset, r.position, r.value) for r in split.collect()) == [
        (0, 0, "red"), (0, 1, "blue"), (1, 0, "blue")]
    keyed = select_key(split, F.col("value"))
    assert {r.key: r["count"] for r in count_by_key(keyed).collect()} == {"red": 1, "blue": 2}
    assert {"topic", "partition", "offset", "timestamp"} <= set(keyed.columns)


def test_map_key_value_and_filters(spark):
    df = records(spark, [(None, "ann,red"), (None, "bob,green"), (None, "cy,Red")])
    fields = F.split("value", ",")
    pairs = map_key_value(df, F.get(fields, 0), F.get(fields, 1))
    assert [r.key for r in filter_values_in(pairs, ["red", "green"]).orderBy("offset").collect()] == ["ann", "bob"]
    assert [r.offset for r in filter_records(pairs, F.col("key") == "cy").collect()] == [2]
