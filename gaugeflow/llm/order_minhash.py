"""Fingerprints of whole texts that tell how close two texts are in edit distance.

For each of many random orders, the two least k-mers of a text are chosen, put back into text order and
hashed together.  Two texts agree in a place if they share both k-mers in the same order, so moving text
around costs likeness, which it would not in a plain set of k-mers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Code points in a k-mer; frequent words and endings are shorter, so unrelated texts share few.
KMER = 12
#: Places in a fingerprint, each of 16 bits.
PLACES = 64
_MULTIPLIERS = np.random.default_rng(20).integers(0, 2**31, PLACES, np.uint32) * np.uint32(2) + np.uint32(1)
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _kmers(text: str) -> np.ndarray:
    """A hash of each k-mer; a text shorter than one k-mer is padded with spaces."""
    points = np.frombuffer(text.ljust(KMER).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    power = [np.uint64(pow(_BASE, n, 2**64)) for n in (1, 2, 4)]
    two = points[:-1] * power[0] + points[1:]
    four = two[:-2] * power[1] + two[2:]
    eight = four[:-4] * power[2] + four[4:]
    return _mix(eight[:-4] * power[2] + four[8:])


def _occurrences(kmers: np.ndarray) -> np.ndarray:
    """How many equal k-mers stand before each one."""
    bits = np.uint64(len(kmers).bit_length())
    place = np.arange(len(kmers), dtype=np.uint64)
    order = np.sort((kmers << bits) | place)
    first = np.flatnonzero(np.diff(order >> bits, prepend=~order[:1] >> bits))
    number = np.empty(len(kmers), np.uint64)
    run = np.repeat(first, np.diff(first, append=len(kmers)))
    number[order & ((np.uint64(1) << bits) - np.uint64(1))] = place - run.astype(np.uint64)
    return number


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text as hexadecimal digits; a null text counts as empty."""
    kmers = _kmers(text or "")
    kmers = _mix(kmers + _occurrences(kmers) * np.uint64(_BASE))
    short = (kmers >> np.uint64(32)).astype(np.uint32)
    places, rows = np.empty(PLACES, np.uint64), max(1, 2**18 // len(short))
    for start in range(0, PLACES, rows):
        ordered = short * _MULTIPLIERS[start:start + rows, None]
        row = np.arange(len(ordered))
        least = ordered.argmin(axis=1)
        ordered[row, least] = 2**32 - 1
        second = ordered.argmin(axis=1)
        a, b = kmers[np.minimum(least, second)], kmers[np.maximum(least, second)]
        places[start:start + rows] = _mix(a * np.uint64(3) + b)
    return (places >> np.uint64(48)).astype(">u2").tobytes().hex()


@F.pandas_udf(StringType())
def order_min_hash(texts: pd.Series) -> pd.Series:
    """The fingerprint of each whole text.  Equal texts have equal ones."""
    return texts.map(fingerprint)


def likeness(one: str | Column, other: str | Column) -> Column:
    """The share of places in which two fingerprints agree, 0 to 1; null if either is null."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    places = F.sequence(F.lit(1), F.lit(4 * PLACES), F.lit(4))
    same = F.filter(places, lambda at: F.substr(one, at, F.lit(4)) == F.substr(other, at, F.lit(4)))
    return F.when(one.isNotNull() & other.isNotNull(), F.size(same) / PLACES)
