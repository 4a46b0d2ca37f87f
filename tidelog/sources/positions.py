"""Reading a log from saved positions, and the positions a reader can start from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.session import read_if_present
from tidelog.sources.records import distinct_records


def partition_end_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, partition): record count and first and last offset.

    Copies share an offset, so the count is of distinct offsets; it is computed
    as an aggregate over (topic, partition, offset) first, so no task sees more
    than a partial count.
    """
    distinct = records.select("topic", "partition", "offset").distinct()
    return distinct.groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def _from_offsets(starts: dict[int, int], strict: bool) -> F.Column:
    """Per listed partition, offsets at (or after, when ``strict``) its start; unlisted
    partitions in full. Plain AND/OR comparisons, so Parquet can skip row groups."""
    listed = [int(p) for p in starts]
    cond = ~F.col("partition").isin(listed)
    for part, first in starts.items():
        bound = F.col("offset") > int(first) if strict else F.col("offset") >= int(first)
        cond = cond | ((F.col("partition") == int(part)) & bound)
    return cond


def read_from_positions(records: DataFrame, start: str | dict[int, int] = "earliest",
                        end_offsets: dict[int, int] | None = None) -> DataFrame:
    """Records at or after a start position, one row per record.

    ``start`` is ``"earliest"`` (everything), ``"latest"`` (nothing that is already in
    the log; only records appended after ``end_offsets``, the last offsets seen when
    reading started) or ``{partition: first_offset}``, where partitions that are not
    listed are read from their beginning. The position filter is applied before copies
    are collapsed, so it reaches the scan.
    """
    if start == "earliest":
        return distinct_records(records)
    if start == "latest":
        if not end_offsets:
            return distinct_records(records.where(F.lit(False)))
        return distinct_records(records.where(_from_offsets(end_offsets, strict=True)))
    if isinstance(start, dict):
        return distinct_records(records.where(_from_offsets(start, strict=False)))
    raise ValueError(f"unknown start position {start!r}")


def load_positions(spark: SparkSession, path: str) -> dict[int, int] | None:
    """The positions committed last at ``path``, one small row per partition, or None."""
    saved = read_if_present(spark, path)
    if saved is None:
        return None
    last = saved.agg(F.max("version")).first()[0]
    return {int(r["partition"]): int(r["next_offset"]) for r in saved.where(F.col("version") == last).collect()}


def save_positions(spark: SparkSession, path: str, positions: dict[int, int]) -> None:
    """Add ``positions`` as the newest version; earlier versions stay as they are, so a
    failed save loses nothing."""
    saved = read_if_present(spark, path)
    version = 0 if saved is None else saved.agg(F.max("version")).first()[0] + 1
    rows = [(int(p), int(o)) for p, o in sorted(positions.items())]
    (spark.createDataFrame(rows, "partition INT, next_offset BIGINT")
     .coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}"))


def read_incrementally(records: DataFrame, positions_path: str, start: str | dict[int, int] = "earliest"
                       ) -> tuple[DataFrame, Callable[[], None]]:
    """Records after the positions the previous run committed, as a consumer group resumes,
    and a function that commits the next positions.

    Commit after the records are used: a run that fails before reads them again. On the
    first run reading begins at ``start``; ``"latest"`` then returns nothing, and its commit
    remembers where the log ended. Records that arrive after this call are left to the next run.
    """
    spark = records.sparkSession
    saved = load_positions(spark, positions_path)
    ends = {int(r["partition"]): int(r["last_offset"]) + 1 for r in partition_end_offsets(records).collect()}
    read = read_from_positions(records, saved if saved is not None else start)
    before_end = ~F.col("partition").isin(list(ends))
    for part, end in ends.items():
        before_end = before_end | ((F.col("partition") == part) & (F.col("offset") < end))
    return read.where(before_end), lambda: save_positions(spark, positions_path, {**(saved or {}), **ends})
