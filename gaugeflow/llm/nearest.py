"""Approximate nearest neighbours by inner product, through learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts with few edges between them, and a small
classifier learns to tell a vector's part.  It deals all vectors to parts, and sends each query to the parts
that most probably hold its neighbours, where the exact products decide.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import bounded_sample, stored, table

#: Vectors that the partitions are learned from, at most.
SAMPLE = 8_192
#: Each part searched adds its nearest to a query's candidates.  Their number is the same for tables of any size,
#: so that candidates grow with the queries alone.
PARTS = 16
GRAPH_NEIGHBOURS = 20
#: Share of a sampled vector's neighbours that the parts searched for it must hold on average.
TARGET_RECALL = 0.95
ROW_BLOCK, QUERY_BLOCK = 8_192, 1_024


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` vectors with the greatest inner product with each one."""
    found = []
    for start in range(0, len(vectors), 256):
        products = vectors[start:start + 256] @ vectors.T
        products[np.arange(len(products)), start + np.arange(len(products))] = -np.inf
        found.append(np.argpartition(-products, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cuts the graph into parts of nearly equal size.

    Starts from halves along the widest direction, then moves vectors to where most of their neighbours are,
    as long as there is room.
    """
    part = np.zeros(len(vectors), int)
    groups = [(np.arange(len(vectors)), 0, parts)]
    while groups:
        rows, first, count = groups.pop()
        if count == 1:
            part[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        order = rows[np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")]
        left = count // 2
        cut = len(order) * left // count
        groups += [(order[:cut], first, left), (order[cut:], first + left, count - left)]
    room, sizes = math.ceil(1.1 * len(vectors) / parts), np.bincount(part, minlength=parts)
    both = np.concatenate([graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])])
    ends = np.concatenate([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    for _ in range(rounds):
        near = np.bincount(ends * parts + part[both], minlength=len(vectors) * parts).reshape(-1, parts)
        gain = near.max(axis=1) - near[np.arange(len(part)), part]
        for row in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain)]:
            best = near[row].argmax()
            if sizes[best] < room:
                sizes[[part[row], best]] += (-1, 1)
                part[row] = best
    return part


class PartClassifier:
    """One hidden layer, trained to predict the parts that a vector's neighbours lie in."""

    def __init__(self, vectors: np.ndarray, wanted: np.ndarray, hidden: int = 128, steps: int = 400):
        random = np.random.default_rng(3)
        self.scale = np.sqrt((vectors**2).mean()) or 1.0
        size, parts = vectors.shape[1], wanted.shape[1]
        self.weights = [random.normal(0, (2 / size)**0.5, (size, hidden)), np.zeros(hidden),
                        random.normal(0, hidden**-0.5, (hidden, parts)), np.zeros(parts)]
        mean, square = [[np.zeros_like(w) for w in self.weights] for _ in range(2)]
        for step in range(1, steps + 1):
            rows = random.integers(0, len(vectors), 512)
            inputs = vectors[rows] / self.scale
            layer = np.maximum(inputs @ self.weights[0] + self.weights[1], 0)
            error = (self._softmax(layer @ self.weights[2] + self.weights[3]) - wanted[rows]) / len(rows)
            back = (error @ self.weights[2].T) * (layer > 0)
            for w, m, s, slope in zip(self.weights, mean, square, [
                    inputs.T @ back, back.sum(axis=0), layer.T @ error, error.sum(axis=0)], strict=True):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    @staticmethod
    def _softmax(values: np.ndarray) -> np.ndarray:
        values = np.exp(values - values.max(axis=1, keepdims=True))
        return values / values.sum(axis=1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All parts of each vector, the most probable first."""
        layer = np.maximum(vectors / self.scale @ self.weights[0] + self.weights[1], 0)
        return np.argsort(-(layer @ self.weights[2] + self.weights[3]), axis=1, kind="stable")


def learn_parts(vectors: np.ndarray, parts: int) -> tuple[PartClassifier, int]:
    """A classifier for balanced parts, and how many parts a query must search to reach the target recall."""
    graph = neighbour_graph(vectors, min(GRAPH_NEIGHBOURS, len(vectors) - 1))
    part = balanced_parts(vectors, graph, parts)
    wanted = np.bincount((np.arange(len(graph))[:, None] * parts + part[graph]).ravel(), minlength=len(graph) * parts)
    classifier = PartClassifier(vectors, wanted.reshape(-1, parts) / graph.shape[1])
    ranked = classifier.ranked(vectors)  # vectors are searched for where the classifier puts them
    place = np.argsort(ranked, axis=1)
    depth = place[np.arange(len(graph))[:, None], ranked[graph, 0]]
    recall = [(depth < searched).mean() for searched in range(1, parts + 1)]
    return classifier, 1 + next(k for k, share in enumerate(recall) if share >= TARGET_RECALL)


def usable(vector: str) -> Column:
    """Whether a vector is not null, not zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_products(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """Each query's ``count`` rows with the greatest inner product, ties to the smaller vec_id."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
    rows = rows.sort_values("vec_id")
    ids = rows["vec_id"].to_numpy()
    products = np.stack(queries["vector"]).astype(float) @ np.stack(rows["vector"]).astype(float).T
    products[queries["vec_id"].to_numpy()[:, None] == ids] = -np.inf
    found = []
    for scores in products:
        least = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
        near = np.flatnonzero((scores >= least) & (scores > -np.inf))
        found.append(near[np.argsort(-scores[near], kind="stable")][:count])
    query, near = np.repeat(np.arange(len(found)), [*map(len, found)]), np.concatenate(found)
    return pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[query], "vec_id": ids[near], "score": products[query, near]})


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 20,
                       parts: int = PARTS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``count`` nearest found for each row where ``queries`` holds.

    ``vectors`` has a unique ``vec_id`` and an ``embedding``; all embeddings that are not null, zero or partly
    non-finite take part and have one length.  Parts and queries of any number are searched block by block.
    """
    rows = stored(vectors.filter(usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), queries.alias("is_query")), "vectors")
    sample = bounded_sample(rows, "vec_id", SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    classifier, searched = None, 1
    if len(sample) > parts:
        classifier, searched = learn_parts(sample.flatten().to_numpy().reshape(len(sample), -1).astype(float), parts)

    @F.pandas_udf("array<int>")
    def ranked_parts(vector: pd.Series) -> pd.Series:
        if classifier is None:
            return pd.Series([[0]] * len(vector))
        return pd.Series([*classifier.ranked(np.stack(vector).astype(float))[:, :searched].astype(np.int32)])

    dealt = stored(rows.withColumn("parts", ranked_parts("vector")), "dealt-vectors")
    asked = dealt.filter("is_query").select("vec_id", "vector", F.explode("parts").alias("part"))
    held = dealt.select("vec_id", "vector", F.get("parts", F.lit(0)).alias("part"))

    def blocks(side: DataFrame, size: int) -> Column:
        """The number of blocks of each part, at least one."""
        sizes = {row["part"]: -(-row["count"] // size) for row in side.groupBy("part").count().collect()}
        return F.get(F.lit([sizes.get(part, 1) for part in range(parts)]), F.col("part"))

    held_blocks, asked_blocks = blocks(held, ROW_BLOCK), blocks(asked, QUERY_BLOCK)
    own = F.pmod(F.xxhash64("vec_id"), held_blocks).cast("int")
    held = held.withColumn("row_block", own).withColumn("query_block", F.explode(F.sequence(F.lit(0), asked_blocks - 1)))
    own = F.pmod(F.xxhash64("vec_id"), asked_blocks).cast("int")
    asked = asked.withColumn("query_block", own).withColumn("row_block", F.explode(F.sequence(F.lit(0), held_blocks - 1)))
    place = ["part", "row_block", "query_block"]
    found = asked.groupBy(*place).cogroup(held.groupBy(*place)).applyInPandas(
        lambda left, right: best_products(left, right, count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
