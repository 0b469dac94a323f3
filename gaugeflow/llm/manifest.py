"""A Merkle manifest of a dataset: one root digest that every row can be checked against.

Rows are leaves, ordered within groups.  Every run of eight nodes is hashed into a parent until one node is
left in each group; the groups' last nodes form a tree of their own, whose top is the root.  Nodes
are labelled with the interval of leaf ranks below them.  A node's parent is the one interval of the next
level that contains its own, and its siblings are what is left of that interval without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored

FANOUT = 8


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    sized = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*sized), 256)


def with_ranks(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place in its ``tree`` (``low``, ``high``) and the ``size`` of the tree, both over all partitions.

    Rows are sorted by ranges, so that a tree of any size is spread over many tasks; what precedes a range
    follows from the number of rows per range and tree.
    """
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "ranges")
    partition = F.shiftright("place", 33).alias("partition")  # how these ids are made up
    blocks = placed.groupBy("tree", partition).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("partition")
    offsets = blocks.select("tree", "partition", F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
                            (F.sum("rows").over(earlier) - F.col("rows") - F.col("first")).alias("offset"))
    rank = F.col("place") + F.col("offset")
    ranked = placed.withColumn("partition", partition).join(offsets, ["tree", "partition"])
    return ranked.withColumns({"low": rank, "high": rank}).drop("place", "partition", "offset")


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, lowest first, with their ``members`` and digest, and the top ``digest`` of each tree."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels, span = leaves.withColumnRenamed("leaf", "digest"), [], 1
    tops = nodes.filter("size = 1").select("tree", "digest")
    while span < largest:
        open_nodes, span = nodes.filter(F.col("size") > span), span * FANOUT
        members = F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("members")
        runs = open_nodes.groupBy("tree", "size", F.expr(f"low div {span}").alias("run")).agg(members).select(
            "*", F.get("members.low", F.lit(0)).alias("low"), F.element_at("members.high", -1).alias("high"),
            F.sha2(F.array_join("members.digest", ""), 256).alias("digest"))
        nodes = stored(runs, "runs")
        levels.append(nodes)
        tops = tops.unionAll(nodes.filter(F.col("size") <= span).select("tree", "digest"))
    return levels, tops


def attach_ancestors(nodes: DataFrame, parents: DataFrame, span: int) -> DataFrame:
    """Adds the ``path`` from each node to the top of its tree: the digests before and after it in every run."""
    def digests(beside: Column) -> Column:
        return F.array_join(F.transform(beside, lambda member: member["digest"]), "")

    step = F.struct(digests(F.filter("members", lambda member: member["high"] < F.col("low"))).alias("before"),
                    digests(F.filter("members", lambda member: member["low"] > F.col("high"))).alias("after"))
    path = F.when(F.col("members").isNull(), F.array()).otherwise(F.concat(F.array(step), "upward"))
    containing = parents.select("tree", "run", F.col("members"), F.col("path").alias("upward"))
    return (nodes.drop("members").withColumn("run", F.expr(f"low div {span}")).join(containing, ["tree", "run"], "left")
            .withColumn("path", path).drop("run", "members", "upward"))


def with_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Leaves with their ``path``; levels are joined from the top, so no parent meets more than its own children."""
    none = "array<struct<before: string, after: string>>"
    above = None
    for level in range(len(levels) - 1, -1, -1):
        runs = levels[level]
        if above is None:
            above = runs.withColumn("path", F.array().cast(none))
        else:
            members = runs.select("tree", "low", F.col("run").alias("own_run"), F.col("members").alias("own_members"), "high")
            above = attach_ancestors(members, above, FANOUT ** (level + 2)).select(
                "tree", F.col("own_run").alias("run"), F.col("own_members").alias("members"), "path")
    return leaves.withColumn("path", F.array().cast(none)) if above is None else attach_ancestors(leaves, above, FANOUT)


def build_manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows that have a ``leaf`` digest; other columns stay, but for these names.

    Leaves are ordered by ``order`` within each ``group``, equal ones by digest; groups by their bytes.  Nulls come
    first in both.  Repeated rows are leaves of their own.  No rows give no manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("order"), "leaf", F.struct("*").alias("row"))
    ranked = with_ranks(stored(rows, "leaves"), ["order", "leaf"])
    levels, tops = grow(ranked)
    groups = with_ranks(stored(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("digest").alias("leaf")),
                               "subroots"), ["group"])
    crown, roots = grow(groups)
    above = with_paths(groups, crown).join(roots, "tree").select(
        F.col("group").alias("tree"), F.col("leaf").alias("subroot"), F.col("digest").alias("root"), F.col("path").alias("crown"))
    return (with_paths(ranked, levels).join(stored(above, "crown"), "tree")
            .select(*[f"row.{name}" for name in leaves.columns if name not in ("subroot", "root", "path")],
                    "subroot", "root", F.concat("path", "crown").alias("path")))


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and the digests beside its path."""
    return F.aggregate(path, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of all digests beside a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
