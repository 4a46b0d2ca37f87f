"""A Merkle tree over a dataset, and the proof that ties every document to its root.

Documents are the leaves, in order of source and id. Every run of ``RUN`` neighbours becomes one
node, level by level, until a source has one node left; the sources' nodes are joined in the same
way to the root. A node is labelled with the interval of leaf places that it covers. Intervals
nest: a node's ancestor is the one on a higher level whose interval contains its own, found by a
join on the level's bucket of places, and its siblings are what is left of the parent's interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.ranks import with_rank
from tidelog.session import cut_lineage

#: Neighbouring nodes that get a common parent.
RUN = 3


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def document_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, ``:`` and the value, a null as ``-``. The
    lengths keep apart rows whose values only together read the same."""
    texts = [column.cast("string") for column in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                    for text in texts))


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes of one tree per ``tree``, from the leaves up, one table per level.

    ``leaves`` has ``tree``, ``size`` (leaves of that tree), ``first`` and ``last`` (the places it
    covers, the end exclusive) and ``digest``. A parent also holds its ``children``. A tree ends at
    the level where one node covers it all.
    """
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while RUN ** (len(levels) - 1) < largest:
        width = RUN ** len(levels)
        unfinished = levels[-1].where(F.col("last") - F.col("first") < F.col("size"))
        runs = unfinished.groupBy("tree", "size", F.floor(F.col("first") / width).alias("bucket")).agg(
            F.array_sort(F.collect_list(F.struct("first", "last", "digest"))).alias("children"))
        levels.append(cut_lineage(runs.select(
            "tree", "size", F.array_min("children.first").alias("first"), F.array_max("children.last").alias("last"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children")))
    return levels


def leaf_paths(levels: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The leaves with ``root``, the digest of their tree, and ``path``: for every level up to it the
    digests of the siblings ``before`` and ``after``, joined.

    ``above`` continues the paths: by ``tree``, the ``path`` and ``root`` of a higher tree whose
    leaves are the roots; they become ``path``'s end and ``top``.
    """
    no_path = F.array().cast("array<struct<before: string, after: string>>")
    above_columns = [F.col("above.path"), F.col("above.top")]
    attached = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level].alias("node")
        is_root = F.col("node.last") - F.col("node.first") == F.col("node.size")
        found = []
        roots = nodes.where(is_root)
        if above is None:
            found.append(roots.select("node.*", F.col("node.digest").alias("root"), F.lit(None).cast("string").alias("top"),
                                      no_path.alias("path")))
        else:
            found.append(roots.join(above.alias("above"), F.col("node.tree") == F.col("above.tree")).select(
                "node.*", F.col("node.digest").alias("root"), above_columns[1], above_columns[0]))
        if attached is not None:
            parents = attached.alias("parent")
            width = RUN ** (level + 1)
            contained = ((F.col("node.tree") == F.col("parent.tree"))
                         & (F.floor(F.col("node.first") / width) == F.floor(F.col("parent.first") / width))
                         & (F.col("node.first") >= F.col("parent.first")) & (F.col("node.last") <= F.col("parent.last")))
            beside = lambda keep: F.array_join(F.transform(F.filter("parent.children", keep), lambda x: x.digest), "")
            step = F.struct(beside(lambda x: x.last <= F.col("node.first")).alias("before"),
                            beside(lambda x: x.first >= F.col("node.last")).alias("after"))
            found.append(nodes.where(~is_root).join(parents, contained).select(
                "node.*", "parent.root", "parent.top", F.concat(F.array(step), "parent.path").alias("path")))
        attached = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    return attached


def proven_documents(docs: DataFrame, leaf: Column, *kept: Column) -> DataFrame:
    """The manifest: one row per row of ``docs`` with ``doc_id``, ``source``, ``leaf``, its source's
    ``subroot``, the dataset's ``root``, the ``path`` of sibling digests between, and ``kept``.

    ``leaf`` is the row's digest (see ``document_digest``). Sources come in code-point order and
    documents by ``doc_id``, nulls first; rows that repeat an id follow in order of their digest.
    A null source is a source of its own. No rows give no rows. Other columns are not read.
    """
    rows = with_rank(docs.select("doc_id", "source", leaf.alias("leaf"), *kept), ["source", "doc_id", "leaf"])
    # A source is known by the place of its first document.
    sources = cut_lineage(rows.groupBy("source").agg(F.min("rank").alias("tree"), F.count("*").alias("size"))
                          .withColumnRenamed("source", "name"))
    leaves = cut_lineage(rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
                         .withColumn("first", F.col("rank") - F.col("tree")).drop("rank")
                         .withColumn("last", F.col("first") + 1).withColumnRenamed("leaf", "digest"))
    levels = tree_levels(leaves)
    plain = ["tree", "size", "first", "last", "digest"]
    roots = [nodes.where(F.col("last") - F.col("first") == F.col("size")).select("tree", "digest") for nodes in levels]
    subroots = roots[0]
    for more in roots[1:]:
        subroots = subroots.union(more)
    upper = with_rank(subroots.withColumnRenamed("tree", "below"), ["below"], "first").select(
        F.lit(0).alias("tree"), F.lit(sources.count()).cast("long").alias("size"), "first",
        (F.col("first") + 1).alias("last"), "digest", "below")
    above = leaf_paths(tree_levels(upper)).select(F.col("below").alias("tree"), "path", F.col("root").alias("top"))
    return leaf_paths(levels, cut_lineage(above)).withColumnsRenamed(
        {"digest": "leaf", "root": "subroot", "top": "root"}).drop(*set(plain) - {"digest"})


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and the siblings of a path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step.before, node, step.after))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)
