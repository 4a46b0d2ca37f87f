"""Reports over a folder of Parquet tables, one for each operator of this package.

Each function takes a session and the folder and returns one row per document (or per query
vector, or per packed piece). Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import digests, language_model, manifest, mixing, packing, repeated_text
from tidelog.llm import secret_scan, simhash, spelling, token_counts, token_files, toxicity, vector_search
from tidelog.session import cut_lineage, new_run_dir


def tokenizer_file(name: str) -> Path:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def fifth(id_column: str = "doc_id") -> Column:
    """Which of five parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), model)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as equal-length sequences; report place and checksum read back."""
    tokenizer = tokenizer_file("word_bpe_49k.json").read_text()
    index = token_files.write_token_files(
        _table(spark, data_dir, "documents"), new_run_dir(spark, "token-files"), tokenizer, end_id=1)
    return token_files.read_token_checksums(index)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weights 5, 2, 1 takes from every document."""
    sizes = cut_lineage(_table(spark, data_dir, "documents")
                        .select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.mix_sources(sizes, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in whole numbers."""
    rows = _table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = rows.where(finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    return vector_search.top_products(vectors, F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").read_text()
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer, end_id=2)
    return pieces.select("doc_id", "piece", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, a digest of their spans, all spans."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    kinds = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(*kinds))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    labels = _table(spark, data_dir, "labels").where(fifth() != 0)
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (fifth() == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models of four fifths of the corpus."""
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), fifth() != 1)
    return scored.select("doc_id", (fifth() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document over three-word shingles and its group within three bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document, and its likeness to an edited copy and to the next document."""
    return digests.compare_with_next(_table(spark, data_dir, "documents"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the dataset's Merkle tree, and whether a copy still leads to its root.

    The copies of half of the documents, chosen by a checksum of the id, have lost their line breaks.
    """
    fields = lambda text: manifest.document_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text])
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = manifest.proven_documents(_table(spark, data_dir, "documents"), fields(F.col("text")), fields(copy).alias("copy"))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"),
                         manifest.folded_root(F.col("copy"), F.col("path")).alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer word that the corpus repeats, with its usual spelling if it is a rare variant."""
    words = spelling.document_words(_table(spark, data_dir, "documents"))
    repeated = (F.length("word") >= spelling.LETTERS) & (F.col("n") >= spelling.OCCURRENCES)
    return spelling.spelling_variants(cut_lineage(words.where(repeated)))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier in the corpus."""
    cut = repeated_text.without_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
