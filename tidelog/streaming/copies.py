"""Dropping repeated copies of a record on a stream, with about one bit of state per record.

Offsets of a partition are dense, so a bitmap per ``BLOCK`` offsets tells which were seen. That is
exact however late a copy arrives, and the state stays thousands of times smaller than a row per record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidelog.sources.records import COORDINATES

#: Offsets of one bitmap.
BLOCK = 1 << 16


def first_sightings(offsets: np.ndarray, seen: bytes) -> tuple[np.ndarray, bytes]:
    """Which of the ``offsets`` (within their block) are new, and the bitmap after them. A bitmap ends at
    the last offset seen."""
    size = max(8 * len(seen), int(offsets.max(initial=-1)) + 1)
    known = np.zeros(size, bool)
    known[:8 * len(seen)] = np.unpackbits(np.frombuffer(seen, np.uint8))
    new = np.zeros(len(offsets), bool)
    new[np.unique(offsets, return_index=True)[1]] = True
    new &= ~known[offsets]
    known[offsets] = True
    return new, np.packbits(known).tobytes()


def drop_copies(records: DataFrame) -> DataFrame:
    """The first copy of every record of a stream, by topic, partition and offset, with all its columns.

    Whole-number columns other than the coordinates must stay below 2**53 if they hold nulls. Blocks of
    offsets spread over the tasks, whatever the keys of the records.
    """

    def keep(block: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = bytes(state.get[0]) if state.exists else b""
        for part in rows:
            new, seen = first_sightings(part["offset"].to_numpy() % BLOCK, seen)
            yield part[new].drop(columns="__block")
        state.update((seen,))

    blocks = records.withColumn("__block", F.floor(F.col("offset") / BLOCK))
    return blocks.groupBy(*COORDINATES[:2], "__block").applyInPandasWithState(
        keep, records.schema, "seen BINARY", "append", GroupStateTimeout.NoTimeout)
