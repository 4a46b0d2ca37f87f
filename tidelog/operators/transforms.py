"""Stateless record transforms. Each keeps the record coordinates, because later
order-dependent operators sort by them. All work unchanged on streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_values(df: DataFrame, fn: Column) -> DataFrame:
    """Replace ``value`` with an expression of the record; the key is kept."""
    return df.withColumn("value", fn)


def flat_map_values(df: DataFrame, values: Column, position: str | None = None) -> DataFrame:
    """One record per element of an array-valued expression, keeping the key and
    coordinates; ``position`` names a column for the element's 0-based index."""
    if position:
        return df.select(*[c for c in df.columns if c != "value"],
                         F.posexplode(values).alias(position, "value"))
    return df.select(*[c for c in df.columns if c != "value"], F.explode(values).alias("value"))


def select_key(df: DataFrame, key: Column) -> DataFrame:
    """Replace ``key`` with an expression of the record; the value is kept."""
    return df.withColumn("key", key)


def map_key_value(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Replace both key and value in one projection."""
    return df.select(key.alias("key"), value.alias("value"),
                     *[c for c in df.columns if c not in ("key", "value")])


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the records matching a predicate."""
    return df.where(predicate)


def filter_values_in(df: DataFrame, allowed: list[str], column: str = "value") -> DataFrame:
    """Keep records whose value is exactly one of ``allowed`` (case-sensitive)."""
    return df.where(F.col(column).isin(list(allowed)))
