"""The Merkle manifest against a tree that is built one node at a time."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tidelog.llm.manifest import document_digest, folded_root, path_digest, proven_documents

COLUMNS = ["doc_id", "source", "text"]


def joined_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """The root, and for every leaf the digests before and after it on each level."""
    paths, nodes = [[] for _ in digests], [([i], digest) for i, digest in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[i:i + 3] for i in range(0, len(nodes), 3)):
            for i, (leaves, _) in enumerate(run):
                step = "".join(d for _, d in run[:i]), "".join(d for _, d in run[i + 1:])
                for leaf in leaves:
                    paths[leaf].append(step)
            above.append((sum((leaves for leaves, _ in run), []), joined_hash(*(d for _, d in run))))
        nodes = above
    return nodes[0][1], paths


def expected(rows):
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row: joined_hash(*(field(row[c]) for c in COLUMNS))
    sources = {}
    for row in rows:
        sources.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row), row["doc_id"]))
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf for _, _, leaf, _ in sorted(sources[name], key=lambda x: x[:3])]) for name in names}
    root, top = tree([trees[name][0] for name in names])
    return sorted(str((doc_id, leaf, trees[name][0], root, joined_hash(*(a + b for a, b in path + top[i]))))
                  for i, name in enumerate(names)
                  for (_, _, leaf, doc_id), path in zip(sorted(sources[name], key=lambda x: x[:3]), trees[name][1]))


def proven(docs, leaf=None):
    own = document_digest([F.col(c) for c in COLUMNS])
    return proven_documents(docs, own, F.coalesce(leaf if leaf is not None else own, own).alias("copy"))


def found(docs):
    rows = proven(docs).select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path"))).collect()
    return sorted(str(tuple(row)) for row in rows)


def test_proofs_equal_a_tree_built_by_hand(spark, odd_docs):
    sizes = {"é": 28, "a": 1, None: 10, "z": 3}  # runs of one, of two, and whole ones
    rows = [(i, name, f"text {i}") for name, size in sizes.items() for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    for frame in (docs, odd_docs, odd_docs.where("doc_id = 3"), odd_docs.selectExpr("nullif(doc_id, 2) doc_id", "source", "text")):
        assert found(frame) == expected([row.asDict() for row in frame.collect()])
    assert proven(odd_docs.limit(0)).count() == 0


def test_a_changed_document_no_longer_leads_to_the_root(spark, odd_docs):
    changed = F.when(F.col("doc_id") == 4, F.sha2(F.lit("other"), 256))
    rows = proven(odd_docs, changed).select("doc_id", (folded_root(F.col("copy"), F.col("path")) == F.col("root")).alias("same"))
    assert {row.doc_id for row in rows.collect() if not row.same} == {4}
