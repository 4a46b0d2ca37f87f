"""Exact search for the vectors with the highest inner products.

Vectors are dealt into shards, and each shard gets a ball tree. Queries visit a shard's balls
in descending order of the highest inner product a ball can hold, and stop where that falls
below the score of the k-th best vector found so far. A bounded sample of the vectors gives
every query such a score before it meets its first ball, and all shards share it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import cut_lineage

#: Vectors in a ball, in a shard, in a block of queries and in the shared sample.
BALL, SHARD, BLOCK, SAMPLE = 256, 16_384, 16_384, 1_024
#: Below every score; exact as a double and as a long.
LOWEST = -(1 << 62)


class BallTree(NamedTuple):
    """The tree's leaves: rows ``starts[i]:starts[i + 1]`` lie within ``radii[i]`` of ``centres[i]``."""

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> BallTree:
    """Halve the rows again and again, across the direction of the point farthest from their centre."""
    centres, radii, leaves, todo = [], [], [], [np.arange(len(ids))]
    while todo:
        rows = todo.pop()
        points = vectors[rows].astype(float)
        centre = points.mean(axis=0)
        distances = np.sqrt(((points - centre) ** 2).sum(axis=1))
        if len(rows) > BALL and distances.max() > 0:
            along = points @ (points[distances.argmax()] - centre)
            halves = np.argpartition(along, len(rows) // 2)
            todo += [rows[halves[:len(rows) // 2]], rows[halves[len(rows) // 2:]]]
        else:
            centres.append(centre)
            radii.append(distances.max())
            leaves.append(rows)
    rows = np.concatenate(leaves)
    return BallTree(ids[rows], vectors[rows], np.cumsum([0, *map(len, leaves)]), np.array(centres), np.array(radii))


def matrix(vectors: pd.Series, bound: float) -> np.ndarray:
    """Rows of whole numbers: as doubles if sums up to ``bound`` are exact in them, else as longs."""
    return np.array(vectors.tolist(), dtype=float if bound < 2 ** 52 else np.int64).reshape(len(vectors), -1)


def kth_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th highest score among these vectors, its own left out."""
    if len(ids) < k:
        return np.full(len(queries), LOWEST, queries.dtype)
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = LOWEST
    return np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]


def search_tree(tree: BallTree, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) of each query's ``k`` best vectors of the tree that reach ``floor``."""
    worst, worst_id = floor.copy(), np.full(len(queries), np.iinfo(np.int64).max)
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype)
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    bounds = queries.astype(float) @ tree.centres.T + np.outer(norms, tree.radii)
    bounds += 1e-6 + 1e-9 * np.abs(bounds)  # rounding must not hide a vector
    ranked = np.argsort(-bounds, axis=1)
    active = np.arange(len(queries))
    for step in range(ranked.shape[1]):
        # A bound equal to the k-th score counts: a tie may have a smaller id.
        active = active[bounds[active, ranked[active, step]] >= worst[active]]
        if not len(active):
            break
        hits = [found]
        for leaf in np.unique(ranked[active, step]):
            some = active[ranked[active, step] == leaf]
            rows = slice(tree.starts[leaf], tree.starts[leaf + 1])
            ids, scores = tree.ids[rows], queries[some] @ tree.vectors[rows].T
            better = (scores > worst[some, None]) | ((scores == worst[some, None]) & (ids < worst_id[some, None]))
            query, row = np.nonzero(better & (ids != query_ids[some, None]))
            hits.append((some[query], ids[row], scores[query, row]))
        query, ids, scores = map(np.concatenate, zip(*hits))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept, last = place < k, place == k - 1
        worst[query[last]], worst_id[query[last]] = scores[last], ids[last]
        found = query[kept], ids[kept], scores[kept]
    return found


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Every query's ``k`` vectors with the highest inner products, ties to the smaller id.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of whole numbers); ``is_query``
    marks the rows that also ask. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; fewer than ``k`` rows if there are fewer other vectors. Null ids, null vectors
    and vectors with a null take no part; rows that repeat an id count once, with their
    smallest vector; vectors are compared with those of their own length. Scores must fit a
    long. Vectors and queries meet in blocks of bounded size.
    """
    whole = vectors.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = cut_lineage(whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))
                       .select("vec_id", "vector", F.size("vector").alias("length"), is_query.alias("asks")))
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))).cast("double"))
    totals = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), largest.alias("largest"),
                      F.max("length").alias("length")).first()
    bound = (totals.largest or 0.0) ** 2 * max(1, totals.length or 1)
    shards, blocks = -(-totals.n // SHARD) or 1, -(-totals.asking // BLOCK) or 1
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()

    def search(key: tuple, shard: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        queries, ids = matrix(asking.vector, bound), asking.vec_id.to_numpy()
        known = sample[sample.length == key[0]]
        floor = (np.full(len(ids), LOWEST, queries.dtype) if known.empty
                 else kth_scores(ids, queries, known.vec_id.to_numpy(), matrix(known.vector, bound), k))
        tree = build_tree(shard.vec_id.to_numpy(), matrix(shard.vector, bound))
        query, found, scores = search_tree(tree, ids, queries, floor, k)
        return pd.DataFrame({"query_id": ids[query], "vec_id": found, "score": scores.astype(np.int64)})

    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    by = ["length", "shard", "block"]
    candidates = rows.select("length", deal(shards).alias("shard"), every(blocks).alias("block"), "vec_id", "vector")
    asking = rows.where("asks").select("length", every(shards).alias("shard"), deal(blocks).alias("block"), "vec_id", "vector")
    found = candidates.groupBy(by).cogroup(asking.groupBy(by)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
