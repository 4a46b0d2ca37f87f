"""Encoding values for the wire: 8-byte big-endian longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(n: Column) -> Column:
    """A BIGINT as exactly 8 bytes, big-endian two's complement (2 -> 0000000000000002)."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """The inverse of ``long_to_bytes``: 8 big-endian bytes read as a signed BIGINT."""
    return F.conv(F.hex(b), 16, -10).cast("bigint")
