"""Record sinks: keyed JSON, long values, Parquet logs and text files round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidelog.functions.wire import bytes_to_long
from tidelog.sources.positions import load_positions, save_positions
from tidelog.sources.records import read_records
from tidelog.sources.sinks import kafka_sink_options, keyed_json_records, long_value_records, write_log
from tidelog.sources.text_files import read_text_lines, write_text


def test_keyed_json_keeps_field_order_and_nulls(spark):
    df = spark.createDataFrame([("a", 5, None)], "k STRING, n INT, t STRING")
    rec = keyed_json_records(df, F.col("k"), {"name": F.col("k"), "amount": F.col("n"), "time": F.col("t")})
    assert [tuple(r) for r in rec.collect()] == [("a", '{"name":"a","amount":5,"time":null}')]


def test_long_values_round_trip(spark):
    df = spark.createDataFrame([("w", -1), ("x", 2 ** 40)], "word STRING, n BIGINT")
    rec = long_value_records(df, "word", "n")
    assert {r.key: bytes(r.value).hex() for r in rec.collect()}["w"] == "ff" * 8
    back = rec.select("key", bytes_to_long(F.col("value")).alias("n"))
    assert {r.key: r.n for r in back.collect()} == {"w": -1, "x": 2 ** 40}


def test_parquet_log_and_positions(spark, tmp_path):
    from log_records import records
    df = records(spark, [("k", "v"), ("k", "w", 1)])
    write_log(df, str(tmp_path / "log"))
    write_log(df, str(tmp_path / "log"))
    assert read_records(spark, str(tmp_path / "log")).count() == 4
    save_positions(spark, str(tmp_path / "pos"), {0: 0})
    save_positions(spark, str(tmp_path / "pos"), {0: 1, 1: 2})
    assert load_positions(spark, str(tmp_path / "pos")) == {0: 1, 1: 2}
    assert load_positions(spark, str(tmp_path / "none")) is None
    assert kafka_sink_options("b:9092", "out")["kafka.acks"] == "all"


def test_text_round_trip_keeps_carriage_returns(spark, tmp_path):
    lines = spark.createDataFrame([("a\rb",), ("",), ("c",)], "value STRING")
    write_text(lines, str(tmp_path / "txt"))
    got = sorted(r.line for r in read_text_lines(spark, str(tmp_path / "txt")).collect())
    assert got == ["", "a\rb", "c"]
