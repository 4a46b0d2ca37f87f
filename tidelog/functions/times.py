"""Instants as ISO-8601 text and epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 UTC instant with seconds, an optional 1-9 digit fraction and a final Z.
ISO_INSTANT_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"


def parse_instant_z(text: Column) -> Column:
    """The instant written by ``text`` (truncated to microseconds), or null if it is not
    an ISO-8601 instant ending in Z with a valid date and time."""
    return F.when(text.rlike(ISO_INSTANT_Z), F.try_to_timestamp(text))


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / 86_400_000).cast("int"))


def format_utc(ts: Column, pattern: str) -> Column:
    """Render an instant with a datetime pattern in UTC, whatever the session time zone
    (``date_format`` would use the session's zone)."""
    return F.to_csv(F.struct(ts.alias("t")), {"timestampFormat": pattern, "timeZone": "UTC"})


def millis_to_iso(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-ddTHH:mm:ss.SSSZ``, without a ``.000`` fraction."""
    text = format_utc(F.timestamp_millis(ms), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return F.regexp_replace(text, r"\.000Z$", "Z")


def instant_to_iso(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss`` plus the shortest exact 3- or 6-digit
    fraction (none when zero) and ``Z``."""
    base = format_utc(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) - F.floor(F.unix_micros(ts) / 1_000_000) * 1_000_000
    frac = (F.when(micros == 0, F.lit(""))
            .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("bigint").cast("string"), 3, "0")))
            .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))
    return F.concat(base, frac, F.lit("Z"))
