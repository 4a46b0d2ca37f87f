"""From raw documents to packed training sequences, in stages that each leave a table.

``python corpus_pipeline.py DATA_DIR OUTPUT`` reads ``documents.parquet`` and ``labels.parquet``
below DATA_DIR and writes the packed pieces. TOKENIZER_DIR names the folder of tokenizer files.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.mixing import mix_sources, repeat_documents, word_count
from tidelog.llm.packing import pack_documents
from tidelog.llm.queries import fifth, tokenizer_file
from tidelog.llm.secret_scan import redact_secrets
from tidelog.llm.simhash import one_of_each_group
from tidelog.llm.toxicity import without_toxic
from tidelog.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject. A fifth of the labels stays unused, to test it."""
    return without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(fifth() != 0))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    clean = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out until their sources have the target weights."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return repeat_documents(mix_sources(rows, word_count(F.col("document.text")))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json").read_text(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
