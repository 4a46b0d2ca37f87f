"""Places of rows in one global order, computed over ranges of that order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import cut_lineage


def with_rank(rows: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """``rows`` with their place, from 0, in ascending ``order`` (nulls first).

    Rows are dealt into ranges of the order, whatever their groups, and only one count per range
    passes through a single task. Rows that are equal in ``order`` follow each other in any order.
    """
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("__place", F.monotonically_increasing_id()))
    # The id holds the range in its upper bits and the row's place in the range in the 33 lower ones.
    ranges = placed.groupBy(F.shiftright("__place", 33).alias("__range")).agg(F.count("*").alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("__range", F.coalesce(before, F.lit(0)).alias("__start"))
    return (placed.join(F.broadcast(starts), F.shiftright("__place", 33) == F.col("__range"))
            .withColumn(name, F.col("__start") + F.col("__place").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("__place", "__range", "__start"))
