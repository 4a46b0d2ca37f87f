"""Reading logs as tables: latest value per key, compaction, regrouping with retractions.

A record replaces the previous value of its key; a null value deletes the key; null
keys are skipped. DataFrames have no order, so every operator takes an explicit order
that is unique per key (``LOG_ORDER`` for keyed logs). Latest-per-key is ``max_by``
over that order: an aggregate with map-side partial results, so hot keys are combined
before the shuffle and repeated copies of a record are harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.running import previous_value, running_totals
from tidelog.sources.records import LOG_ORDER, RECORD_COLUMNS


def latest_by_key(df: DataFrame, order: list[str] | None = None, key: str = "key",
                  value: str = "value", keep_deletes: bool = False) -> DataFrame:
    """The table a keyed log describes: ``(key, value)`` of each key's last record.

    Deleted keys (last value null) are dropped unless ``keep_deletes``, which a
    stream needs so that a deletion reaches the sink. Works on streams in update mode.
    """
    order = order or LOG_ORDER
    latest = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.col(value), F.struct(*order)).alias(value)))
    return latest if keep_deletes else latest.where(F.col(value).isNotNull())


def compact_log(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """What a compacted topic keeps: the last record of every non-null key, in full,
    deletion markers included. Reading the result as a table gives ``latest_by_key``."""
    order = order or LOG_ORDER
    last = (df.where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.max_by(F.struct(*RECORD_COLUMNS), F.struct(*order)).alias("r")))
    return last.select("r.*")


def count_by_current_value(df: DataFrame, order: list[str] | None = None, key: str = "key",
                           value: str = "value") -> DataFrame:
    """Keys per current value, with a zero row for every value that some key held
    before but none holds now.

    Each non-null value of a keyed record was the key's current value when it was
    written, so the values ever held are the distinct non-null values. Both sides
    are aggregates with partial results; the final join is on the value.
    """
    order = order or LOG_ORDER
    keyed = df.where(F.col(key).isNotNull())
    current = latest_by_key(keyed, order, key, value).groupBy(value).agg(F.count("*").alias("count"))
    ever = keyed.where(F.col(value).isNotNull()).select(value).distinct()
    return (ever.join(current, on=value, how="left")
            .select(value, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def regroup_deltas(df: DataFrame, order: list[str], bucket: Column, key: str = "key",
                   value: str = "value", checkpoint: bool = True) -> DataFrame:
    """Regroup a table by its value: every record leaves its key's old group and
    enters the new one.

    Output per record, in order: ``step`` 0 with ``group`` = the key's previous value
    and ``delta`` -1 (when it had one), then ``step`` 1 with the new value and +1
    (unless the record deletes the key). The record's order columns are kept.
    """
    keyed = df.where(F.col(key).isNotNull())
    with_prev = previous_value(keyed, [key], order, bucket, value, "__prev", checkpoint)
    rows = F.array(
        F.struct(F.lit(0).alias("step"), F.col("__prev").alias("group"), F.lit(-1).alias("delta")),
        F.struct(F.lit(1).alias("step"), F.col(value).alias("group"), F.lit(1).alias("delta")),
    )
    exploded = with_prev.select(*order, F.explode(rows).alias("d"))
    return exploded.select(*order, "d.step", "d.group", "d.delta").where(F.col("group").isNotNull())


def group_count_changelog(deltas: DataFrame, order: list[str], bucket: Column) -> DataFrame:
    """Every successive count of every group over ``regroup_deltas`` output: one row per
    delta with the group's count after it (a retraction comes before its addition)."""
    return running_totals(deltas, ["group"], [*order, "step"], bucket,
                          sums={"count": F.col("delta").cast("bigint")})
