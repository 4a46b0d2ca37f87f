"""Full-text search of the document store, ranked by relevance (BM25)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.payloads import json_object_reason
from tidelog.plans.indexing import stored_documents
from tidelog.session import cut_lineage

#: Top-level fields of a document that are searched.
TEXT_FIELDS = ("title", "comment", "Description")
#: BM25: how soon repeats of a term stop to count, and how much long documents are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def terms(text: Column) -> Column:
    """Lower-case runs of letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def searched_text(doc: Column) -> Column:
    """The searched string fields of a JSON document, joined by spaces; empty if it has none."""
    parsed = F.when(json_object_reason(doc).isNull(), F.try_parse_json(doc))
    fields = [F.try_variant_get(parsed, f"$.{name}", "variant") for name in TEXT_FIELDS]
    return F.concat_ws(" ", *(F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))
                              for field in fields))


def search_documents(store: DataFrame, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most relevant documents for every query: ``(query, rank, id, score)``.

    Documents are read once for all queries and reduced to their length and the counts of the
    queries' terms; every task keeps its own best ``k`` before the last shuffle. Ties go to the
    smaller id. Documents with none of a query's terms are no matches.
    """
    spark = store.sparkSession
    asked = spark.range(1).select(*(F.array_distinct(terms(F.lit(query))) for query in queries)).first()
    wanted = sorted({term for query in asked for term in query})
    found = terms(searched_text(F.col("doc")))
    count = lambda term: F.size(F.filter("terms", lambda t: t == term))
    counted = cut_lineage(store.select("id", found.alias("terms")).select(
        "id", F.size("terms").alias("length"), F.array(*map(count, wanted)).cast("array<int>").alias("counts")))
    holding = [F.count_if(F.col("counts")[i] > 0) for i in range(len(wanted))]
    n, mean, *held = counted.agg(F.count("*"), F.avg("length"), *holding).first()

    def relevance(term: str) -> Column:
        i = wanted.index(term)
        times = F.col("counts")[i]
        rarity = F.log(F.lit(1 + (n - held[i] + 0.5) / (held[i] + 0.5)))
        length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (mean or 1.0)
        return F.when(times > 0, rarity * times / (times + SATURATION * length)).otherwise(0.0)

    scores = F.array(*(F.struct(F.lit(i).alias("number"), F.lit(query).alias("query"),
                                F.round(sum(map(relevance, words), F.lit(0.0)), 6).alias("score"),
                                sum((F.col("counts")[wanted.index(word)] for word in words), F.lit(0)).alias("hits"))
                       for i, (query, words) in enumerate(zip(queries, asked))))
    matches = counted.select("id", F.explode(scores).alias("match")).select("id", "match.*").where("hits > 0")
    best = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))


def search_documents_job(spark: SparkSession, data_dir: str,
                         queries: Sequence[str] = ("copper harbor", "velvet falcon lantern", "Überblick")) -> DataFrame:
    return search_documents(stored_documents(spark, data_dir), queries)
