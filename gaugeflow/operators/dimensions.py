"""Dimension maintenance: calendar, station seeding and keyed updates.

Dimensions are small (bounded by the number of stations or days), so these
operators may number rows with an unpartitioned window; facts never are.
Updates are expressed as a left join plus ``when(matched, new).otherwise(old)``
so that a NULL in the update overwrites (``coalesce`` would keep the old value).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.times import calendar_season, date_key, iso_weekday
from gaugeflow.operators.quality import not_blank, with_list_order

LIMIT_COLUMNS = ("verlaagd", "normaal_min", "normaal_max", "licht_verhoogd", "verhoogd", "hoogwater",
                 "extreem_hoogwater")

#: Full station dimension schema, as written by this library.
DIM_STATION_COLUMNS = ("station_id", "code", "name", "river", "region", "lat", "lon", *LIMIT_COLUMNS)

CALENDAR_SCHEMA = "date_id int, full_date date, year int, month int, week int, day_of_week int, season string"


def date_dimension(spark: SparkSession, start: dt.date | str = "2023-01-01", end: dt.date | str = "2026-12-31",
                   existing: DataFrame | None = None) -> DataFrame:
    """Inclusive calendar, one row per day; dates already in ``existing`` are kept as they are.

    ``week`` is the ISO week number paired with the calendar year (so
    2023-01-01 is week 52 of 2023); ``day_of_week`` is ISO (Monday 1).
    """
    bounds = spark.createDataFrame([(str(start), str(end))], "lo string, hi string")
    days = bounds.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("full_date"))
    d = F.col("full_date")
    calendar = days.select(date_key(d).alias("date_id"), d, F.year(d).alias("year"), F.month(d).alias("month"),
                           F.weekofyear(d).alias("week"), iso_weekday(d).alias("day_of_week"),
                           calendar_season(F.month(d)).alias("season"))
    if existing is None:
        return calendar
    kept = existing.select(*[c.split()[0] for c in CALENDAR_SCHEMA.split(", ")])
    return kept.unionByName(calendar.join(kept.select("date_id"), "date_id", "left_anti"))


def seed_stations(dim_station: DataFrame, station_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add listed stations with new codes; returns (new dimension, added rows).

    The first list entry of a code gives its name, river and region; it is
    inserted only with a non-blank name and river.  New ids continue after the
    largest existing id in code order.  Existing rows never change.
    """
    ordered = with_list_order(station_list)
    first = (ordered.where(not_blank(F.col("code")))
                    .groupBy("code")
                    .agg(F.min_by(F.struct("name", "river", "region"), "list_pos").alias("e"))
                    .select("code", "e.name", "e.river", "e.region"))
    candidates = first.where(not_blank(F.col("name")) & not_blank(F.col("river")))
    new = candidates.join(dim_station.select("code"), "code", "left_anti")
    top = dim_station.agg(F.max("station_id")).first()[0] or 0
    numbered = new.withColumn("station_id", (F.lit(top) + F.row_number().over(Window.orderBy("code"))).cast("bigint"))
    added = numbered.select(*[F.col(c) if c in numbered.columns else F.lit(None).alias(c)
                              for c in DIM_STATION_COLUMNS])
    existing = dim_station.select(*DIM_STATION_COLUMNS)
    added = added.select(*[F.col(f.name).cast(f.dataType) for f in existing.schema.fields])
    return existing.unionByName(added), added


def with_columns_if_absent(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add each missing column as NULL of its type (a schema migration that rewrites nothing else)."""
    for name, dtype in columns.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def apply_thresholds(dim_station: DataFrame, limits: DataFrame) -> DataFrame:
    """Overwrite all seven limits of stations present in the update; NULL in the update becomes NULL.

    A dimension from before limits existed gets the seven columns first.
    """
    dim_station = with_columns_if_absent(dim_station, {c: "decimal(8,1)" for c in LIMIT_COLUMNS})
    update = limits.select(F.col("code"), F.lit(True).alias("matched"),
                           *[F.col(c).alias(f"new_{c}") for c in LIMIT_COLUMNS])
    joined = dim_station.join(update, "code", "left")
    replaced = [F.when(F.col("matched"), F.col(f"new_{c}")).otherwise(F.col(c)).cast("decimal(8,1)").alias(c)
                for c in LIMIT_COLUMNS]
    others = [c for c in dim_station.columns if c not in LIMIT_COLUMNS]
    return joined.select(*others, *replaced).select(*dim_station.columns)


def threshold_codes_without_station(dim_station: DataFrame, limits: DataFrame) -> DataFrame:
    """Update codes that match no station (exact)."""
    return limits.select("code").join(dim_station.select("code"), "code", "left_anti")


def extract_coordinates(locations: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Per station code, lat and lon of the last catalogue entry (largest ``pos``) having both."""
    complete = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    ours = complete.join(dim_station.select("code"), "code", "left_semi")
    return (ours.groupBy("code")
                .agg(F.max_by(F.struct("lat", "lon"), "pos").alias("c"))
                .select("code", F.col("c.lat").cast("double").alias("lat"), F.col("c.lon").cast("double").alias("lon")))


def apply_coordinates(dim_station: DataFrame, locations: DataFrame) -> DataFrame:
    """Set lat and lon (6 decimals) from the catalogue where found; others keep theirs. Adds ``found``.

    A dimension from before coordinates existed gets the two columns first.
    """
    dim_station = with_columns_if_absent(dim_station, {"lat": "decimal(9,6)", "lon": "decimal(9,6)"})
    coords = extract_coordinates(locations, dim_station).select(
        "code", F.col("lat").alias("new_lat"), F.col("lon").alias("new_lon"), F.lit(True).alias("found"))
    joined = dim_station.join(coords, "code", "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    lat = F.when(found, F.col("new_lat").cast("decimal(9,6)")).otherwise(F.col("lat"))
    lon = F.when(found, F.col("new_lon").cast("decimal(9,6)")).otherwise(F.col("lon"))
    others = [c for c in dim_station.columns if c not in ("lat", "lon")]
    return joined.select(*others, lat.cast("decimal(9,6)").alias("lat"), lon.cast("decimal(9,6)").alias("lon"),
                         found.alias("found"))


def unmatched_codes(dim_station: DataFrame, limits: DataFrame, locations: DataFrame) -> DataFrame:
    """Update codes without a station, and stations without a complete coordinates entry."""
    no_station = threshold_codes_without_station(dim_station, limits).select(
        F.lit("threshold_without_station").alias("kind"), "code")
    complete = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("code")
    no_coords = dim_station.select("code").join(complete, "code", "left_anti").select(
        F.lit("station_without_coordinates").alias("kind"), "code")
    return no_station.unionByName(no_coords)
