"""Removing passages that an earlier document already holds.

Two documents that share a passage of ``length`` words also share a seed in it: the least hash among its runs
of a third of that length.  Seeds are compared first.  A seed that other documents hold too is extended to both
sides, to every passage of full length around it, and these are compared in turn; overlapping repeats
join into maximal ones.

A popular passage stands in very many documents, so these are never paired.  Each seed, and each passage, is
summed up to the least document that holds it, and only that one is told; what a document is not told about is repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.llm.storage import stored, table

#: Words of the shortest passage that counts as repeated.
LENGTH = 50


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word; words are parted by ASCII white space."""
    return pd.util.hash_array(np.array(text.encode().split(), dtype=object), categorize=False)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` neighbours, made from those of half the length."""
    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * np.uint64(0x9E3779B97F4A7C15)
        return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + right

    if length == 1:
        return hashes
    half = run_hashes(hashes, length // 2)
    whole = joined(half[:-(length // 2)], half[length // 2:])
    return joined(whole[:-1], hashes[length - 1:]) if length % 2 else whole


def least_of_neighbours(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        hashes, reach = np.minimum(hashes[:-reach], hashes[reach:]), 2 * reach
    return np.minimum(hashes[:len(hashes) - (width - reach)], hashes[width - reach:])


def passages(text: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The seed and the hash of each run of ``length`` words, by the place of its first word."""
    words = word_hashes(text)
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    short = max(1, length // 3)
    seeds = least_of_neighbours(run_hashes(words, short), length - short + 1)
    return seeds.view(np.int64), run_hashes(words, length).view(np.int64)


def pieces(batch: pa.RecordBatch, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``most`` bytes each, unless a single row has more."""
    if batch.nbytes <= most or len(batch) < 2:
        yield batch
    else:
        half = len(batch) // 2
        yield from pieces(batch.slice(0, half), most)
        yield from pieces(batch.slice(half), most)


def row_values(column: pa.Array) -> list:
    """A column's values as Python objects, lists of numbers as arrays."""
    if not pa.types.is_list(column.type) or pa.types.is_struct(column.type.value_type):
        return column.to_pylist()
    return [value.values.to_numpy(zero_copy_only=False) if value.is_valid else [] for value in column]


def map_rows(rows: DataFrame, function: Callable[..., tuple | None], schema: str) -> DataFrame:
    """The row that ``function`` makes of each row's values, if any; a null list of numbers reads as empty."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole)):
            made = [row for row in map(function, *map(row_values, batch.columns)) if row is not None]
            if made:
                columns = [pa.array(column, field.type) for column, field in zip(zip(*made), target)]
                yield pa.RecordBatch.from_arrays(columns, schema=target)

    return rows.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, length: int = LENGTH, form: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """``doc_id, n_words, repeats, kept`` of every row: maximal repeated passages (start and length in words) and the rest.

    A word is repeated if any ``length`` consecutive words around it also stand in a document with a lesser
    ``doc_id``.  ``form`` makes ``kept`` of the other words, joined by single spaces; unless a digest or the
    like will do, it is their text.  Null texts have no words.  Rows without ``doc_id`` are left whole and make nothing a
    repeat; rows that share one count as one document.  Other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def seeds(doc_id: int, text: str) -> tuple:
        return doc_id, np.unique(passages(text, length)[0])

    def around_shared_seeds(doc_id: int | None, text: str, own_seeds: np.ndarray) -> tuple:
        found, hashes = passages(text, length)
        shared = np.flatnonzero(~np.isin(found, own_seeds)) if doc_id is not None else []
        words = text.encode().split()
        if not len(shared):
            return doc_id, len(words), None, [], [], form(b" ".join(words))
        return doc_id, len(words), text, np.diff(shared, prepend=0).astype(np.int32), hashes[shared], None

    def cut(doc_id: int, n_words: int, text: str, gaps: np.ndarray, first: np.ndarray) -> tuple:
        starts, words = np.cumsum(gaps), text.encode().split()
        starts = starts[~np.isin(passages(text, length)[1][starts], first)]
        parts = np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1) if len(starts) else []
        repeats = [{"start": int(part[0]), "length": int(part[-1] - part[0]) + length} for part in parts]
        for repeat in reversed(repeats):
            del words[repeat["start"]:repeat["start"] + repeat["length"]]
        return doc_id, n_words, repeats, form(b" ".join(words))

    seeded = map_rows(texts.filter("doc_id IS NOT NULL"), seeds, "doc_id long, seeds array<long>")
    own = (seeded.select("doc_id", F.explode("seeds").alias("seed")).groupBy("seed")
           .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).filter("doc_id = last")
           .groupBy("doc_id").agg(F.collect_list("seed").alias("own_seeds")))
    read = stored(map_rows(texts.join(own, "doc_id", "left"), around_shared_seeds,
                           "doc_id long, n_words long, text string, gaps array<int>, hashes array<long>, kept string"), "passages")
    unsure = read.filter("text IS NOT NULL").drop("kept")
    first = (unsure.select("doc_id", F.explode("hashes").alias("passage")).groupBy("passage")
             .agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_list("passage").alias("first")))
    schema = "doc_id long, n_words long, repeats array<struct<start: int, length: int>>, kept string"
    whole = read.filter("text IS NULL").select("doc_id", "n_words", F.array().cast("array<struct<start: int, length: int>>").alias("repeats"), "kept")
    return map_rows(unsure.drop("hashes").join(first, "doc_id", "left"), cut, schema).unionAll(whole)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document an earlier one holds, and a digest of the rest."""
    kept = remove_repeats(table(spark, sf_dir, "documents"), form=lambda words: sha256(words).hexdigest())
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, repeat: total + repeat["length"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.col("kept").alias("kept_sha256"))
