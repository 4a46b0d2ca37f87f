"""Per-key state for regrouping a table on a stream.

Spark rejects a streaming aggregate over the output of another streaming aggregate,
because the first one emits no retractions. ``regroup_stream`` keeps each key's
current value in checkpointed state (``applyInPandasWithState``) and emits signed
deltas: negative for a group that keys leave, positive for one that they enter. Summing
the deltas per group in update mode gives counts that fall to zero and stay.

Calling Python once per key costs far more than a key's own work, so keys share a
fixed number of state entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DELTA_SCHEMA = "group STRING, delta BIGINT"
#: State entries that all keys share. A checkpoint keeps its keys where this number put them.
BUCKETS = 4_096


def pack_members(members: dict[str, tuple]) -> bytes:
    """Keys with their (value, order) as an Arrow stream."""
    values, orders = zip(*members.values())
    columns = [pa.array(column) for column in (members, values, *zip(*orders))]
    batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_members(packed: bytes) -> dict[str, tuple]:
    keys, values, *orders = (column.to_pylist() for column in pa.ipc.open_stream(packed).read_all().columns)
    return dict(zip(keys, zip(values, zip(*orders))))


def move_members(members: dict[str, tuple], rows: Iterable[tuple]) -> dict[str, int]:
    """Apply rows of (key, value, order), in any sequence, to ``members`` and return by how much each
    group grew. Groups that a row named are there even if they kept their size."""
    moved, deltas = {}, {}
    for key, value, order in rows:
        saved, now = members.get(key), moved.get(key)
        if saved and order <= saved[1] or now and order == now[1]:
            continue
        if value is not None:
            deltas.setdefault(value, 0)
        if now is None or order > now[1]:
            moved[key] = value, order
    for key, (value, _) in moved.items():
        old = members[key][0] if key in members else None
        if old is not None:
            deltas[old] = deltas.get(old, 0) - 1
        if value is not None:
            deltas[value] += 1
    members.update(moved)
    return deltas


def regroup_stream(df: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """Signed group deltas of a keyed stream (null value = deletion, null key skipped).

    Within a micro-batch a key's rows count in ``order``; a row not after the last
    applied one is ignored, so redelivered records change nothing. Batches must follow
    the order across keys' records, as a log's partitions do.
    """
    # Timestamps enter the order as epoch microseconds, so state compares plain integers.
    types = dict(df.dtypes)
    ordered = [F.unix_micros(F.col(c)) if types[c] == "timestamp" else F.col(c) for c in order]
    keyed = df.where(F.col(key).isNotNull()).select(
        F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("__bucket"), F.col(key).alias("__key"), F.col(value).alias("__value"),
        *[column.alias(f"__order_{i}") for i, column in enumerate(ordered)])

    def rows_of(parts: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for part in parts:
            _, keys, values, *orders = (part[c].tolist() for c in part.columns)
            yield from zip(keys, values, zip(*orders))

    def apply(bucket: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        members = unpack_members(bytes(state.get[0])) if state.exists else {}
        deltas = move_members(members, rows_of(parts))
        state.update((pack_members(members),))
        yield pd.DataFrame({"group": list(deltas), "delta": list(deltas.values())})

    return keyed.groupBy("__bucket").applyInPandasWithState(
        apply, DELTA_SCHEMA, "members BINARY", "append", GroupStateTimeout.NoTimeout)


def group_counts(deltas: DataFrame) -> DataFrame:
    """Current members per group from signed deltas; update mode emits changed groups."""
    return deltas.groupBy("group").agg(F.sum("delta").cast("bigint").alias("count"))
