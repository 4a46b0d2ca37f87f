"""Text files to a log and back: every complete line is one unkeyed record, and
every record one line of the output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def complete_lines(files: DataFrame, body: str = "body", with_position: bool = False) -> DataFrame:
    """``(line)`` for every line ended by LF or CRLF; a last line without an end is
    incomplete and skipped. ``with_position`` adds ``file_name`` and ``line_no``."""
    pieces = F.split(F.col(body), r"\r?\n", -1)
    complete = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    if with_position:
        return files.select("file_name", F.posexplode(complete).alias("line_no", "line"))
    return files.select(F.explode(complete).alias("line"))


def lines_to_records(lines: DataFrame, topic: str) -> DataFrame:
    """Lines as unkeyed records of ``topic``; the file and line number, when present,
    are kept so the log can be read back in order."""
    extra = [c for c in ("file_name", "line_no") if c in lines.columns]
    return lines.select(F.lit(None).cast("string").alias("key"), F.col("line").alias("value"),
                        F.lit(topic).alias("topic"), *extra)


def write_text(records: DataFrame, path: str) -> None:
    """Append each record's value as one LF-terminated line of text files."""
    records.select("value").write.mode("append").option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files, split at LF only: ``(line)``."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
