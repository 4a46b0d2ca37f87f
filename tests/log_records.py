"""Small record frames for the tests."""

from __future__ import annotations

import datetime as dt

RECORD_DDL = "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def records(spark, rows, topic="t"):
    """A record frame from (key, value) pairs or (key, value, partition) triples, in
    offset order; timestamps rise with the offset."""
    base = dt.datetime(2024, 1, 1)
    out = []
    for i, row in enumerate(rows):
        key, value = row[0], row[1]
        part = row[2] if len(row) > 2 else 0
        out.append((key, value, topic, part, i, base + dt.timedelta(seconds=i)))
    return spark.createDataFrame(out, RECORD_DDL)
