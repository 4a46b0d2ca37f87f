"""What to do with records that cannot be decoded.

Decoders add a ``reason`` column (null for good records). By default a bad record
fails the job, as a strict consumer would; in quarantine mode bad records are set
aside with their reason and processing goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAIL = "fail"
QUARANTINE = "quarantine"


def check_mode(on_error: str) -> str:
    if on_error not in (FAIL, QUARANTINE):
        raise ValueError(f"on_error must be {FAIL!r} or {QUARANTINE!r}, not {on_error!r}")
    return on_error


def good_records(df: DataFrame, on_error: str = FAIL, reason: str = "reason") -> DataFrame:
    """Rows whose ``reason`` is null, without that column.

    ``fail``: the first bad row raises inside the task and fails the job.
    ``quarantine``: bad rows are filtered out (read them with ``bad_records``).
    """
    check_mode(on_error)
    r = F.col(reason)
    cols = [c for c in df.columns if c != reason]
    # Each row carries a zero- or one-element array that is exploded, instead of a
    # filter on ``reason``: Catalyst would push such a filter below the projection that
    # decodes the payload (and below any repartition), decoding every payload twice
    # and in the scan tasks. As a generator the decode runs once, where it is written.
    if on_error == FAIL:
        # The columns travel inside the exploded value, so no later filter can be
        # pushed below the check: every bad record fails the job, even one that a
        # later step would have dropped.
        one = F.array(F.struct(*cols))
        keep = F.when(r.isNull(), one).otherwise(F.raise_error(F.concat(F.lit("bad record: "), r)))
        return df.select(F.explode(keep).alias("__good")).select("__good.*")
    # Quarantine: the columns pass through unchanged, so partitioning on them is kept
    # and later filters may run earlier (a dropped row is dropped either way).
    keep = F.when(r.isNull(), F.array(F.lit(True)))
    return df.select(*cols, F.explode(keep).alias("__keep")).drop("__keep")


def bad_records(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Rows whose ``reason`` is set: the quarantine."""
    return df.where(F.col(reason).isNotNull())


def write_quarantine(df: DataFrame, path: str, reason: str = "reason") -> None:
    """Append the bad rows, with their reason, to a quarantine table."""
    bad_records(df, reason).write.mode("append").parquet(path)
