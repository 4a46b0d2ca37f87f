"""End-to-end jobs over the log tables. Each ``*_job(spark, data_dir)`` reads the tables
it needs from ``data_dir`` (``<name>.parquet``) and returns a lazy DataFrame."""

from __future__ import annotations


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
