"""Intermediate tables and small helpers that several operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once to shared storage and read from there by every later step."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of a row: the checksum of its key's text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON text; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def slices(batch: pa.RecordBatch, column: str, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each, but one row at least."""
    start = size = 0
    for end, value in enumerate(batch.column(column)):
        more = len(value.as_buffer()) if value.is_valid else 0
        if size + more > most and end > start:
            yield batch.slice(start, end - start)
            start, size = end, 0
        size += more
    if len(batch) > start:
        yield batch.slice(start)


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``df``, or all if it has fewer; the same rows each time, by a hash of their key."""
    share = most / max(1, df.count())
    return df if share >= 1 else df.filter(F.pmod(F.xxhash64(key), F.lit(2**52)) / float(2**52) < share)


def bounded_sample_of_each(df: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each group, or all if it has fewer, chosen by a hash of their key; no null groups."""
    shares = df.groupBy(group).agg((F.lit(float(most)) / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000_000)) / 1e9
    return df.join(F.broadcast(shares), group).filter(place < F.col("_share")).drop("_share")
