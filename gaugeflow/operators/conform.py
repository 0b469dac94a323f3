"""Conforming landed raw readings (all text) into typed warehouse columns.

Raw rows carry their ingest order as ``source_file`` and ``line_no``; every
operator here keeps those two columns so later steps can pick "the first row"
deterministically, which ``dropDuplicates`` cannot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import SENTINEL_LIMIT, quality_code, reading_value
from gaugeflow.functions.times import date_key, parse_instant

#: Datums kept by default: Dutch NAP for levels, NVT (none) for discharge.
ACCEPTED_DATUMS = ("NAP", "NVT")

#: Quantity of files landed before the quantity column existed (levels only).
DEFAULT_QUANTITY = "WATHTE"

#: Columns giving a raw row's ingest order: landed file, then line in the file.
INGEST_ORDER = ["source_file", "line_no"]

#: First and last day of the warehouse calendar.
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2026-12-31"


def filter_datum(raw: DataFrame, accepted: tuple[str, ...] = ACCEPTED_DATUMS) -> DataFrame:
    """Raw rows whose datum is one of ``accepted`` (exact match); nothing is converted."""
    return raw.where(F.col("hoedanigheid").isin(*accepted))


def normalize_time(raw: DataFrame) -> DataFrame:
    """Adds ``measured_at`` (UTC instant, NULL when unreadable) and ``date_id`` (UTC YYYYMMDD)."""
    timed = raw.withColumn("measured_at", parse_instant(F.col("timestamp")))
    return timed.withColumn("date_id", date_key(F.col("measured_at")))


def null_sentinels(raw: DataFrame, limit: float = SENTINEL_LIMIT) -> DataFrame:
    """Adds ``value``: the reading as a decimal, NULL for missing, NaN and sentinel values."""
    return raw.withColumn("value", reading_value(F.col("value_cm"), limit))


def conform_readings(raw: DataFrame, limit: float = SENTINEL_LIMIT) -> DataFrame:
    """Project raw text rows to typed fact columns, keeping the ingest order columns."""
    timed = raw.withColumn("measured_at", parse_instant(F.col("timestamp")))
    return timed.select(
        "source_file", "line_no", "station_code", "measured_at",
        date_key(F.col("measured_at")).alias("date_id"),
        reading_value(F.col("value_cm"), limit).alias("value_cm"),
        F.coalesce(F.col("grootheid"), F.lit(DEFAULT_QUANTITY)).alias("grootheid"),
        "proces_type", "hoedanigheid",
        quality_code(F.col("quality_code")).alias("quality_code"),
        "status")


def in_calendar(date_id, start: str = CALENDAR_START, end: str = CALENDAR_END):
    """True when a YYYYMMDD key lies in the calendar range."""
    lo, hi = int(start.replace("-", "")), int(end.replace("-", ""))
    return date_id.between(lo, hi)


def resolve_station_keys(raw: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Per distinct raw station code: the station id with exactly that code (or NULL) and its row count."""
    counts = raw.groupBy("station_code").agg(F.count(F.lit(1)).alias("raw_rows"))
    dim = dim_station.select(F.col("code").alias("station_code"), "station_id")
    return counts.join(dim, "station_code", "left").select("station_code", "station_id", "raw_rows")


def restrict_to_calendar(raw: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Per station code with problems: rows dated outside the calendar and rows with an unreadable time."""
    timed = normalize_time(raw)
    counted = timed.groupBy("station_code").agg(
        F.count_if(F.col("date_id").isNotNull() & ~in_calendar(F.col("date_id"), start, end)).alias("outside"),
        F.count_if(F.col("measured_at").isNull()).alias("unparseable"))
    return counted.where((F.col("outside") > 0) | (F.col("unparseable") > 0))


def layout_batches(raw: DataFrame) -> list[DataFrame]:
    """The raw rows as landed batches, one per file layout.

    Each landing run writes files of one layout, so grouping runs by layout
    gives two batches whatever the number of runs.  Files of the older layout
    have no quantity column; their batch is shown without it, as its CSV
    would be read.
    """
    old = raw.where(F.col("grootheid").isNull()).drop("grootheid")
    new = raw.where(F.col("grootheid").isNotNull())
    return [old, new]


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
