"""Session settings and the shared folder that holds checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. UTC keeps timestamp text and epoch arithmetic stable;
# AQE coalesces small shuffle partitions and splits skewed join partitions at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume; static settings are left alone."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stream sinks, document stores and lineage-cutting tables
    live below it, so every executor can reach them and they outlive any one executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tidelog/{name}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` once in the shared checkpoint folder (a reliable checkpoint)
    and return a DataFrame that reads it back.

    Used where a plan consumes the same intermediate table in two branches (a chunk
    summary and a join back): without it each branch would scan and decode the log
    again. Streaming frames are returned unchanged.
    """
    if df.isStreaming:
        return df
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/tidelog/rdd")
    return df.checkpoint(eager=True)


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 << 20,
                           minimum: int = 200) -> int:
    """A ``spark.sql.shuffle.partitions`` value for a job whose largest shuffle is about
    ``input_bytes`` (for these jobs, the decoded log): one partition per
    ``partition_bytes``, so each reducer's share fits in executor memory without
    spilling much. AQE merges partitions that turn out small."""
    return max(minimum, -(-int(input_bytes) // partition_bytes))


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet. Any other
    failure to read is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
