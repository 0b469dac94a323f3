"""Dimension jobs: each writes a new version of its table and reports what it changed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import dimensions as dims
from gaugeflow.session import run_folder, use_utc
from gaugeflow.sources.warehouse import read_table

#: Days of the default calendar 2023-01-01..2026-12-31.
DEFAULT_CALENDAR_DAYS = 1461


def _read(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, base, n) for n in names]


def _publish(spark: SparkSession, label: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each table under a fresh run folder and return them read back."""
    folder = run_folder(spark, label)
    out = {}
    for name, df in tables.items():
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def build_calendar(spark: SparkSession, fact: DataFrame, start: str = "2023-01-01", end: str = "2026-12-31",
                   existing: DataFrame | None = None) -> dict[str, DataFrame]:
    """Calendar, its row-count check and the fact rows whose date key is not in it."""
    calendar = dims.date_dimension(spark, start, end, existing)
    expected_days = (F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start))) + 1).cast("bigint")
    folder = run_folder(spark, "calendar")
    path = os.path.join(folder, "dim_date")
    calendar.write.mode("overwrite").parquet(path)
    calendar = spark.read.parquet(path)
    first, last = (F.date_format(F.lit(day).cast("date"), "yyyyMMdd").cast("int") for day in (start, end))
    check = calendar.where(F.col("date_id").between(first, last)).agg(
        F.count(F.lit(1)).alias("actual"), F.count_distinct("date_id").alias("days")).select(
        "actual", expected_days.alias("expected"),
        ((F.col("actual") == expected_days) & (F.col("days") == expected_days)).alias("complete"))
    outside = (fact.select("date_id").join(F.broadcast(calendar.select("date_id")), "date_id", "left_anti")
                   .agg(F.count(F.lit(1)).alias("fact_rows_outside_calendar")))
    reports = _publish(spark, "calendar_checks", {"row_check": check, "facts_outside": outside})
    return {"dim_date": calendar, **reports}


def seed_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Date dimension 2023-01-01..2026-12-31, written and read back."""
    (fact,) = _read(spark, base, "fact_readings")
    return build_calendar(spark, fact)["dim_date"]


def seed_stations(spark: SparkSession, base: str) -> DataFrame:
    """Station dimension with newly listed stations added, written as a new version."""
    dim, listed = _read(spark, base, "dim_station", "station_list")
    new_dim, added = dims.seed_stations(dim, listed)
    written = _publish(spark, "dim_station", {
        "dim_station": new_dim,
        "added": added.agg(F.count(F.lit(1)).alias("stations_added"))})
    return written["dim_station"].select("station_id", "code", "name", "river", "region")


def load_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Station limits after the threshold update, written as a new dimension version."""
    dim, limits = _read(spark, base, "dim_station", "station_limits")
    written = _publish(spark, "dim_station", {
        "dim_station": dims.apply_thresholds(dim, limits),
        "unmatched": dims.threshold_codes_without_station(dim, limits)})
    return written["dim_station"].select("station_id", "code", *dims.LIMIT_COLUMNS)


def add_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Station coordinates from the location catalogue, written as a new dimension version."""
    dim, locations = _read(spark, base, "dim_station", "locations")
    updated = dims.apply_coordinates(dim, locations)
    written = _publish(spark, "dim_station", {
        "dim_station": updated.drop("found"),
        "coordinates": updated.select("station_id", "code", "lat", "lon", "found"),
        "without_coordinates": updated.where(~F.col("found") & (F.col("lat").isNull() | F.col("lon").isNull()))
                                      .select("station_id", "code")})
    return written["coordinates"]


def extract_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates of our stations from the last complete catalogue entry."""
    locations, dim = _read(spark, base, "locations", "dim_station")
    return dims.extract_coordinates(locations, dim)


def unmatched_codes(spark: SparkSession, base: str) -> DataFrame:
    """Threshold codes without a station and stations without coordinates."""
    return dims.unmatched_codes(*_read(spark, base, "dim_station", "station_limits", "locations"))


#: The default calendar, restated for DuckDB.
SEED_CALENDAR_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS full_date)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date, CAST(year(full_date) AS INTEGER) AS year,
       CAST(month(full_date) AS INTEGER) AS month, CAST(week(full_date) AS INTEGER) AS week,
       CAST(isodow(full_date) AS INTEGER) AS day_of_week,
       CASE WHEN month(full_date) IN (12, 1, 2) THEN 'winter' WHEN month(full_date) IN (3, 4, 5) THEN 'spring'
            WHEN month(full_date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM d
"""

#: Seeded station dimension, restated for DuckDB.
SEED_STATIONS_SQL = """
WITH l AS (SELECT *, row_number() OVER () AS pos FROM station_list),
f AS (SELECT code, arg_min(name, pos) AS name, arg_min(river, pos) AS river, arg_min(region, pos) AS region
      FROM l WHERE code IS NOT NULL AND NOT regexp_full_match(code, '\\s*') GROUP BY code),
n AS (SELECT * FROM f WHERE name IS NOT NULL AND NOT regexp_full_match(name, '\\s*')
        AND river IS NOT NULL AND NOT regexp_full_match(river, '\\s*')
        AND code NOT IN (SELECT code FROM dim_station))
SELECT station_id, code, name, river, region FROM dim_station
UNION ALL
SELECT (SELECT coalesce(max(station_id), 0) FROM dim_station) + row_number() OVER (ORDER BY code COLLATE "C"),
       code, name, river, region FROM n
"""

#: Limits after the threshold update, restated for DuckDB.
LOAD_THRESHOLDS_SQL = """
SELECT d.station_id, d.code,
""" + ",\n".join(
    f"       CASE WHEN u.code IS NOT NULL THEN u.{c} ELSE d.{c} END AS {c}" for c in dims.LIMIT_COLUMNS
) + """
FROM dim_station d LEFT JOIN station_limits u ON u.code = d.code
"""

_LAST_COMPLETE = """
SELECT code, arg_max(lat, pos) AS lat, arg_max(lon, pos) AS lon FROM locations
WHERE lat IS NOT NULL AND lon IS NOT NULL AND code IN (SELECT code FROM dim_station) GROUP BY code
"""

#: Coordinates from the last complete entry, restated for DuckDB.
EXTRACT_COORDINATES_SQL = _LAST_COMPLETE

#: Coordinates applied to the stations, restated for DuckDB.
ADD_COORDINATES_SQL = f"""
WITH c AS ({_LAST_COMPLETE})
SELECT d.station_id, d.code,
       CASE WHEN c.code IS NOT NULL THEN CAST(c.lat AS DECIMAL(9,6)) ELSE d.lat END AS lat,
       CASE WHEN c.code IS NOT NULL THEN CAST(c.lon AS DECIMAL(9,6)) ELSE d.lon END AS lon,
       c.code IS NOT NULL AS found
FROM dim_station d LEFT JOIN c USING (code)
"""

#: Unmatched codes of both kinds, restated for DuckDB.
UNMATCHED_CODES_SQL = """
SELECT 'threshold_without_station' AS kind, code FROM station_limits WHERE code NOT IN (SELECT code FROM dim_station)
UNION ALL
SELECT 'station_without_coordinates', code FROM dim_station
WHERE code NOT IN (SELECT code FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL)
"""
