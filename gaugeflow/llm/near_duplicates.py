"""Similarity join of documents on their word n-grams, by MinHash banding.

Documents that agree in one band of MinHash values are candidates, and each candidate pair is verified on the
full n-gram sets.  Documents with equal sets are joined once for all of them.  A bucket of candidates of any
size is compared block by block, and gives counts and links to the least document in place of pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.storage import slices, stored, table

WORDS = 5
SIMILARITY = 0.8
#: Share of pairs at exactly the least similarity that become candidates; of closer pairs, hardly any is missed.
RECALL = 0.9995
ROWS = 5
#: Candidates of one bucket that are compared with as many others at a time.
BLOCK = 256
WORD = re.compile(r"\w+")


def bands_for(similarity: float, rows: int = ROWS, recall: float = RECALL) -> int:
    """The number of bands of ``rows`` values in which pairs of this similarity agree at least once."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


class WordHashes(dict):
    """A 64-bit hash of each word, remembered for up to 200,000 words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        return value


_HASHES = WordHashes()


def ngram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted hashes of a text's word n-grams, ignoring case and punctuation.

    A text with fewer words is one n-gram; one without any word has none.
    """
    found = WORD.findall((text or "").lower())
    if not found:
        return np.empty(0, np.uint32)
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    count = min(words, len(hashes))
    joined = np.zeros(len(hashes) - count + 1, np.uint64)
    for at in range(count):
        joined = (joined ^ (joined >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + len(joined)]
    joined = (joined ^ (joined >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((joined >> np.uint64(32)).astype(np.uint32))


def band_hashes(grams: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """One hash for each band of MinHash values."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    least = np.full(bands * rows, 2**32 - 1, np.uint32)
    for start in range(0, len(grams), 4096):
        mixed = grams[start:start + 4096] * factors[:, None]
        least = np.minimum(least, (mixed ^ (mixed >> np.uint32(15))).min(axis=1))
    powers = random.integers(0, 2**62, rows, np.uint64) * np.uint64(2) + np.uint64(1)
    return (least.reshape(bands, rows) * powers).sum(axis=1, dtype=np.uint64).view(np.int64)


def signatures(docs: DataFrame, bands: int, words: int) -> DataFrame:
    """``doc_id``, a digest of its n-gram set (null for none) and its band hashes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            sets = [ngram_set(text, words) for text in batch.column("text").to_pylist()]
            digests = [blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None for grams in sets]
            hashes = [band_hashes(grams, bands) if len(grams) else None for grams in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                names=["doc_id", "grams", "bands"])
        _HASHES.clear()  # the worker may go on with other stages

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, grams binary, bands array<long>")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    _, gram = np.unique(gram[shared], return_inverse=True)
    owner, common = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
        part = slice(*np.searchsorted(gram, [start, start + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], gram[part] - start] = 1
        common += has @ has.T
    return common


def verified_links(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """``doc_id, links, least`` of each document with a link to another in the two blocks of ``rows``.

    ``links`` counts a neighbour once for each of its copies, in the first band only that the two share.
    """
    rows = rows.sort_values("doc_id", ignore_index=True)
    ids, copies, band = rows["doc_id"].to_numpy(), rows["copies"].to_numpy(), rows["band"][0]
    sizes = rows["grams"].map(len).to_numpy()
    common = common_counts([*rows["grams"]])
    near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(near, False)
    if rows["one"][0] != rows["two"][0]:
        near &= rows["block"].to_numpy()[:, None] != rows["block"].to_numpy()
    hashes = np.stack(rows["bands"])
    for earlier in range(band):
        near &= hashes[:, None, earlier] != hashes[:, earlier]
    least, before = np.arange(len(ids)), None
    while before is None or (least != before).any():
        before, least = least, np.minimum(least, np.where(near, least, len(ids)).min(axis=1))
    found = near.any(axis=1)
    return pd.DataFrame({"doc_id": ids, "links": near @ copies, "least": ids[least]})[found]


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """``doc_id, class_id, links`` for every document.

    Two documents are linked if the Jaccard similarity of their word n-gram sets is ``similarity`` or more.
    ``links`` is the number of other documents linked to this one, and ``class_id`` the least document that
    links lead to.  A document without words has no links.  ``doc_id`` must be unique; other columns than
    ``text`` are not looked at.
    """
    signed = stored(signatures(docs, bands_for(similarity), words), "signatures")
    equal = signed.filter("grams is not null").groupBy("grams").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    equal = stored(equal, "equal-sets")

    members = equal.select(F.col("first").alias("doc_id"), F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members")).filter("size > 1")
    # Copies of a text mostly meet in many bands; buckets with the same members need one comparison.
    buckets = buckets.groupBy("size", "members").agg(F.min(F.struct("band", "value")).alias("at")).select("size", "at.*")
    candidates = stored(members.join(buckets, ["band", "value"]), "candidates")

    @F.pandas_udf("array<int>")
    def grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: ngram_set(text, words).view(np.int32), na_action=None)

    wanted = candidates.select("doc_id").distinct().join(equal.withColumnRenamed("first", "doc_id").drop("grams"), "doc_id")
    sets = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").withColumn("grams", grams("text")).drop("text")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = candidates.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns(
        {"one": F.least("block", "other"), "two": F.greatest("block", "other")})
    links = placed.join(sets, "doc_id").groupBy("band", "value", "one", "two").applyInPandas(
        lambda rows: verified_links(rows, similarity), "doc_id long, links long, least long")
    links = stored(links, "similar")

    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    near = links.groupBy("doc_id").agg(F.sum("links").alias("links")).join(classes.toDF("doc_id", "class_id"), "doc_id")
    sets = equal.select("grams", F.col("first").alias("doc_id"), "copies").join(near, "doc_id", "left").select(
        "grams", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.select("doc_id", "grams").join(sets, "grams", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates and the number of links of every document."""
    return join_similar(table(spark, sf_dir, "documents"))
