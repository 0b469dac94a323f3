"""The prefix tree of conversations: which ones begin alike, and what sharing their beginnings saves.

Each conversation is a path of turn ids.  Sorted paths are cut into shards by range.  In a shard, paths are laid
out as padded matrices, in which a change against the row above marks where a node starts, so each depth
is summed up at once.  Nodes at a shard's edges may go on in the next one: their sums stay open, as two paths
per shard, and go through the same step again until one shard is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.llm.storage import stored

#: Turns that one task sorts and sums up.
SHARD_TURNS = 100_000
#: Turns laid out side by side; longer conversations go on in further matrices.
WIDTH = 32
#: Per turn: its id, its words, and the sums that conversations bring to its node.  Sums leave out what is still open.
STEP = "id: long, words: long, n_convs: long, conv_id: long, n_children: long, n_leaves: long, saved_tokens: long"
NODE = "id long, parent long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
SCHEMA = f"{NODE}, path array<struct<{STEP}>>"
#: Stands for no conversation yet; also the greatest id.
NOBODY = 2**63 - 1
#: Joins a turn's hash with that of the turns before it.
FACTOR = 0x9E3779B97F4A7C15


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` (arrays of role and text): rows in the order of ``turn``, null first, ties by content.

    A null role or text becomes empty; rows without ``conv_id`` are left out, repeated ones stay.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda turn: F.struct(turn["role"], turn["text"])).alias("turns"))


def as_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, path``: from the textless root (id 0) on, every turn's id stands for all turns up to it."""
    @F.pandas_udf("array<long>")
    def chained(turns: pd.Series) -> pd.Series:
        return turns.map(lambda hashes: list(accumulate(hashes.tolist(), lambda so_far, turn: (so_far * FACTOR ^ turn) & NOBODY, initial=0)))

    ids = chained(F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"])))
    words = F.transform("turns", lambda turn: F.regexp_count(turn["text"], F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
    steps = F.arrays_zip(ids.alias("id"), F.concat(F.array(F.lit(0).cast("long")), words).alias("words"))
    none = F.lit(0).cast("long")
    return conversations.select("conv_id", F.transform(steps, lambda step: F.struct(
        step["id"].alias("id"), step["words"].alias("words"), F.lit(1).cast("long").alias("n_convs"), F.col("conv_id").cast("long").alias("conv_id"),
        none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"))).alias("path"))


def padded(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """A matrix of the ids at depth ``first`` and the following ones, -1 behind the end of a path."""
    depth = first + np.arange(WIDTH)
    return np.where(depth < lengths[:, None], ids[np.minimum(starts[:, None] + depth, len(ids) - 1)], -1)


def lexicographic(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The order of the paths by their ids; a path stands before those that it begins."""
    rank = np.zeros(len(lengths), np.int64)
    for first in range((lengths.max() - 1) // WIDTH * WIDTH, -1, -WIDTH):  # what follows decides between equal rows
        rows = np.flatnonzero(lengths > first)
        matrix = np.column_stack((padded(ids, starts[rows], lengths[rows], first), rank[rows]))
        order = np.lexsort(matrix.T[::-1])
        changed = np.append(True, (matrix[order[1:]] != matrix[order[:-1]]).any(axis=1))
        rank[:] = 0
        rank[rows[order]] = np.cumsum(changed)
    return np.argsort(rank, kind="stable")


def sum_up(path: dict[str, np.ndarray], starts: np.ndarray, lengths: np.ndarray, whole: bool) -> tuple[dict, list[dict]]:
    """All nodes that end within a shard, and the sums of those at its edges as two open paths (none if ``whole``).

    Depths are summed up from the deepest on, each taking over what its children came to.
    """
    order = lexicographic(path["id"], starts, lengths)
    starts, lengths = starts[order], lengths[order]
    last, deepest = len(order) - 1, lengths.max()
    edges = [] if whole else [{name: np.zeros(lengths[row], np.int64) for name in path} for row in (0, last)]
    nodes, children = [], None
    for first in range((deepest - 1) // WIDTH * WIDTH, -1, -WIDTH):
        rows = np.flatnonzero(lengths > first)
        matrix = padded(path["id"], starts[rows], lengths[rows], first)
        changes = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        changes = np.vstack((np.ones((1, WIDTH), bool), changes))
        for column in range(min(WIDTH, deepest - first) - 1, -1, -1):
            depth = first + column
            here = matrix[:, column] >= 0
            cells, begins = starts[rows[here]] + depth, np.flatnonzero(changes[here, column])
            node = {name: np.add.reduceat(path[name][cells], begins) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
            node["conv_id"] = np.minimum.reduceat(path["conv_id"][cells], begins)
            node["id"], node["words"] = (path[name][cells[begins]] for name in ("id", "words"))
            node["row"] = rows[here][begins]
            if children is not None:
                parent = np.searchsorted(node["row"], children["row"], side="right") - 1
                np.add.at(node["n_children"], parent, 1)
                np.add.at(node["n_leaves"], parent, children["n_leaves"])
                np.add.at(node["saved_tokens"], parent, children["saved_tokens"])
            closed = np.ones(len(begins), bool)
            for edge, row, at in zip(edges, (0, last), (0, -1)):
                if lengths[row] > depth:
                    repeated = not closed[at]  # already told by the first path
                    for name in path:
                        edge[name][depth] = 0 if repeated and name not in ("id", "words") else node[name][at]
                    if repeated:
                        edge["conv_id"][depth] = NOBODY
                    closed[at] = False
            node["parent"] = path["id"][cells[begins] - 1] if depth else np.zeros(len(begins), np.int64)
            node["depth"] = np.full(len(begins), depth)
            children = {name: values[closed] for name, values in node.items()}
            children["n_leaves"] = np.where(children["n_children"] == 0, 1, children["n_leaves"])
            children["saved_tokens"] = children["saved_tokens"] + (children["n_convs"] - 1) * children["words"]
            nodes.append(children)
    return {name: np.concatenate([part[name] for part in nodes]) for name in nodes[0]}, edges


def sum_up_shards(paths: DataFrame, whole: bool) -> DataFrame:
    """The nodes that each partition completes, and rows with an open ``path`` for its edges."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.column("path") for batch in batches if len(batch)]
        if not parts:
            return
        column = pa.concat_arrays(parts)
        steps = dict(zip((field.name for field in column.type.value_type), column.flatten().flatten()))
        lengths = column.value_lengths().to_numpy().astype(np.int64)
        nodes, edges = sum_up({name: values.to_numpy() for name, values in steps.items()}, np.cumsum(lengths) - lengths, lengths, whole)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[name]) for name in schema.names[:-1]]
                                         + [pa.nulls(len(nodes["id"]), schema.types[-1])], schema=schema)
        if edges:
            values = pa.StructArray.from_arrays([np.concatenate([edge[name] for edge in edges]) for name in steps], names=list(steps))
            open_paths = pa.ListArray.from_arrays(np.cumsum([0, *(len(edge["id"]) for edge in edges)]).astype(np.int32), values)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(edges), kind) for kind in schema.types[:-1]]
                                             + [open_paths.cast(schema.types[-1])], schema=schema)

    return paths.select("path").mapInArrow(run, SCHEMA)


def digests_of_ends(paths: DataFrame) -> DataFrame:
    """``id, ends_sha256``: a digest of the conversations that end at each node, by ascending number.

    The numbers run through the digest one after the other, so a node may end any number of conversations.
    """
    schema = to_arrow_schema(StructType.fromDDL("id long, ends_sha256 string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            ids, done = batch.column("id").to_numpy(), []
            cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
            numbers = batch.column("conv_id").to_pylist()
            for start, end in zip(cuts, cuts[1:]):
                text = ",".join(map(str, numbers[start:end])).encode()
                if digest is not None and ids[start] == node:
                    digest.update(b"," + text)
                    continue
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = int(ids[start]), hashlib.sha256(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], schema=schema)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], schema=schema)

    ends = paths.select(F.element_at("path.id", -1).alias("id"), "conv_id").repartition("id").sortWithinPartitions("id", "conv_id")
    return ends.mapInArrow(run, "id long, ends_sha256 string")


def prefix_tree(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations ``conv_id, turns`` (arrays of role and text).

    A node is named by ``depth`` and its least conversation.  ``n_leaves`` and ``saved_tokens`` cover its whole
    subtree; the latter counts the words of each turn as often as sharing its node saves them.  A conversation without
    turns belongs to the root alone; no conversations give no rows.  ``conv_id`` must be unique.
    """
    paths = stored(as_paths(conversations), "paths")
    nodes, left, key = None, paths, "conv_id"
    while True:
        turns, count = left.agg(F.coalesce(F.sum(F.size("path")), F.lit(0)), F.count("*")).first()
        shards = min(-(-turns // shard_turns), count // 4)  # four paths at least, as two may stay open
        whole = shards <= 1
        dealt = left.coalesce(1) if whole else left.repartitionByRange(shards, F.col("path.id"), key)
        summed = stored(sum_up_shards(dealt, whole), "nodes")
        done = summed.filter("path IS NULL").drop("path")
        nodes = done if nodes is None else nodes.unionAll(done)
        if whole:
            break
        left, key = summed.filter("path IS NOT NULL"), F.col("path.conv_id")
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, "parent", "left").join(digests_of_ends(paths), "id", "left")
    return found.select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
