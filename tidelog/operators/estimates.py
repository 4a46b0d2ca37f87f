"""Bounded-memory estimates: distinct counts and quantiles.

Each runs as an aggregate with mergeable sketches (HyperLogLog++, Greenwald-Khanna),
so executors build partial sketches and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, column: Column, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: the estimated number of distinct non-null values (relative standard
    deviation ``rsd``)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def quantile_estimates(df: DataFrame, column: Column, quantiles: dict[str, float],
                       accuracy: int = 10_000, cast: str = "int") -> DataFrame:
    """One row with an approximate quantile per name; the rank error is at most
    1/accuracy of the row count."""
    qs = list(quantiles.values())
    arr = F.percentile_approx(column, qs, accuracy)
    row = df.agg(arr.alias("q"))
    return row.select(*[F.col("q")[i].cast(cast).alias(name) for i, name in enumerate(quantiles)])
