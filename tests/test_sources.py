"""Record sources: schema, copies, positions and wire values."""

from __future__ import annotations

from log_records import records
from tidelog.sources.positions import load_positions, partition_end_offsets, read_from_positions, read_incrementally
from tidelog.sources.records import distinct_records, kafka_source_options, record_id


def test_distinct_records_collapses_copies(spark):
    df = records(spark, [("k", "v", 0), ("k", "w", 1)])
    assert distinct_records(df.unionByName(df)).count() == 2


def test_positions(spark):
    df = records(spark, [("k", str(i), i % 2) for i in range(5)])
    ends = {r.partition: (r.records, r.first_offset, r.last_offset)
            for r in partition_end_offsets(df.unionByName(df)).collect()}
    assert ends == {0: (3, 0, 4), 1: (2, 1, 3)}
    assert read_from_positions(df, "earliest").count() == 5
    assert read_from_positions(df, "latest").count() == 0
    assert read_from_positions(df, "latest", {0: 2, 1: 1}).count() == 2  # offsets 3 and 4 arrived later
    assert sorted(r.offset for r in read_from_positions(df, {0: 2}).collect()) == [1, 2, 3, 4]


def test_record_id_and_kafka_options(spark):
    df = records(spark, [("k", "v")], topic="recent-changes")
    assert df.select(record_id()).first()[0] == "recent-changes_0_0"
    opts = kafka_source_options("broker:9092", "t", {0: 5, 1: 7})
    assert opts["startingOffsets"] == '{"t": {"0": 5, "1": 7}}'


def test_from_kafka_decodes_binary_and_replaces_bad_utf8(spark):
    import datetime as dt
    from tidelog.sources.records import from_kafka
    # Rows shaped like Spark's Kafka source output; the invalid byte is made up for the test.
    rows = [(b"k", b"caf\xc3\xa9", "t", 0, 0, dt.datetime(2024, 1, 1)),
            (None, b"bad\xff", "t", 1, 5, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, "
                                     "offset BIGINT, timestamp TIMESTAMP")
    got = [(r.key, r.value) for r in from_kafka(df).orderBy("offset").collect()]
    assert got == [("k", "café"), (None, "bad�")]


def test_read_incrementally_resumes_after_committed_positions(spark, tmp_path):
    df = records(spark, [("k", str(i), i % 2) for i in range(6)])
    log, pos = str(tmp_path / "log"), str(tmp_path / "pos")
    offsets = lambda read: sorted(r.offset for r in read.collect())
    df.where("offset < 3").write.parquet(log)
    read, _ = read_incrementally(spark.read.parquet(log), pos)
    assert offsets(read) == [0, 1, 2]
    read, commit = read_incrementally(spark.read.parquet(log), pos)  # the run before failed to commit
    assert offsets(read) == [0, 1, 2]
    commit()
    df.where("offset >= 3").write.mode("append").parquet(log)
    read, commit = read_incrementally(spark.read.parquet(log), pos)
    assert offsets(read) == [3, 4, 5]
    commit()
    assert load_positions(spark, pos) == {0: 5, 1: 6}
    assert offsets(read_incrementally(spark.read.parquet(log), pos)[0]) == []


def test_read_incrementally_from_latest(spark, tmp_path):
    df = records(spark, [("k", str(i), i % 2) for i in range(6)])
    log, pos = str(tmp_path / "log"), str(tmp_path / "pos")
    df.where("offset < 4").write.parquet(log)
    read, commit = read_incrementally(spark.read.parquet(log), pos, "latest")
    assert read.count() == 0
    commit()
    df.where("offset >= 4").write.mode("append").parquet(log)
    assert sorted(r.offset for r in read_incrementally(spark.read.parquet(log), pos)[0].collect()) == [4, 5]


def test_absent_store_is_empty(spark, tmp_path):
    from tidelog.plans import indexing
    assert indexing.document_store(spark, str(tmp_path)) is None
    df = records(spark, [(None, '{"meta":{"id":"a"}}')])
    assert [r.id for r in indexing.index_change_records(df, None).collect()] == ["a"]


def test_shuffle_partition_sizing():
    from tidelog.session import shuffle_partitions_for
    assert shuffle_partitions_for(100 * 2 ** 40) == 409600
    assert shuffle_partitions_for(1000) == 200
