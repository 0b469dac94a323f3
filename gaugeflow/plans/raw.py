"""Jobs over the landed raw readings: conforming, key checks and quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.times import ISO_INSTANT
from gaugeflow.operators import conform, quality
from gaugeflow.plans.oracle import half_up_sql
from gaugeflow.session import use_utc
from gaugeflow.sources.warehouse import read_table


def _raw(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "readings_raw")


def filter_datum(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows in the NAP or NVT datum, unchanged."""
    kept = conform.filter_datum(_raw(spark, base))
    return kept.select("source_file", "line_no", "station_code", "hoedanigheid")


def normalize_time(spark: SparkSession, base: str) -> DataFrame:
    """Raw timestamps as UTC instants and UTC date keys."""
    timed = conform.normalize_time(_raw(spark, base))
    return timed.select("source_file", "line_no", "timestamp", "measured_at", "date_id")


def null_sentinels(spark: SparkSession, base: str) -> DataFrame:
    """Raw values as decimals with missing, NaN and sentinel values as NULL."""
    return conform.null_sentinels(_raw(spark, base)).select("source_file", "line_no", "value_cm", "value")


def conform_readings(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows projected to typed fact columns, with their ingest order."""
    return conform.conform_readings(_raw(spark, base))


def resolve_station_keys(spark: SparkSession, base: str) -> DataFrame:
    """Raw station codes with their station id (NULL when unknown) and row counts."""
    return conform.resolve_station_keys(_raw(spark, base), read_table(spark, base, "dim_station"))


def restrict_to_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Per station code: raw rows dated outside the calendar or with unreadable times."""
    return conform.restrict_to_calendar(_raw(spark, base))


def union_batches(spark: SparkSession, base: str) -> DataFrame:
    """Both landed file layouts concatenated by column name."""
    merged = conform.union_batches(*conform.layout_batches(_raw(spark, base)))
    return merged.select("source_file", "line_no", "station_code", "grootheid", "value_cm")


def process_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per raw station code: total, observed and forecast rows, first and last timestamp."""
    return quality.process_type_counts(_raw(spark, base))


def quality_status_profile(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows per station code, quality code and status."""
    return quality.quality_status_profile(_raw(spark, base))


def coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per listed station: observed raw readings against the expected 10-minute count."""
    start, end = quality.COVERAGE_PERIOD
    expected = ((end - start).days + 1) * 1440 // 10
    return quality.coverage_report(_raw(spark, base), read_table(spark, base, "station_list"), expected)


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per station code: raw readings that landed after later-timed readings of their series."""
    return quality.late_arrivals(conform.conform_readings(_raw(spark, base)))


def stations_per_river(spark: SparkSession, base: str) -> DataFrame:
    """Station-list entries per river."""
    use_utc(spark)
    return quality.stations_per_river(read_table(spark, base, "station_list"))


def validate_stations(spark: SparkSession, base: str) -> DataFrame:
    """Missing or empty code, name and river fields of the station list."""
    use_utc(spark)
    return quality.validate_stations(read_table(spark, base, "station_list"))


_PARSED = (f"CASE WHEN regexp_full_match(timestamp, '{ISO_INSTANT[1:-1]}') "
           "THEN try_cast(timestamp AS TIMESTAMPTZ) END")
_DATE_ID = "CAST(strftime(timezone('UTC', {t}), '%Y%m%d') AS INTEGER)"
_VALUE = ("CASE WHEN try_cast(value_cm AS DECIMAL(38,6)) < 999999 "
          "THEN CAST(try_cast(value_cm AS DECIMAL(38,6)) AS DECIMAL(18,6)) END")
_QUALITY = "CAST(try_cast(quality_code AS DECIMAL(12,4)) AS SMALLINT)"

#: Raw rows in an accepted datum, restated for DuckDB.
FILTER_DATUM_SQL = ("SELECT source_file, line_no, station_code, hoedanigheid FROM readings_raw "
                    "WHERE hoedanigheid IN ('NAP', 'NVT')")

#: Parsed UTC instants and date keys, restated for DuckDB.
NORMALIZE_TIME_SQL = f"""
WITH p AS (SELECT source_file, line_no, timestamp, {_PARSED} AS measured_at FROM readings_raw)
SELECT source_file, line_no, timestamp, measured_at, {_DATE_ID.format(t='measured_at')} AS date_id FROM p
"""

#: Values with sentinels as NULL, restated for DuckDB.
NULL_SENTINELS_SQL = f"SELECT source_file, line_no, value_cm, {_VALUE} AS value FROM readings_raw"

#: Raw rows as typed fact columns, restated for DuckDB.
CONFORM_READINGS_SQL = f"""
WITH p AS (SELECT *, {_PARSED} AS ts FROM readings_raw)
SELECT source_file, line_no, station_code, ts AS measured_at, {_DATE_ID.format(t='ts')} AS date_id,
       {_VALUE} AS value_cm, coalesce(grootheid, 'WATHTE') AS grootheid, proces_type, hoedanigheid,
       {_QUALITY} AS quality_code, status
FROM p
"""

#: Raw codes against the station dimension, restated for DuckDB.
RESOLVE_STATION_KEYS_SQL = """
SELECT r.station_code, d.station_id, count(*) AS raw_rows
FROM readings_raw r LEFT JOIN dim_station d ON d.code = r.station_code GROUP BY ALL
"""

#: Calendar rejects per station code, restated for DuckDB.
RESTRICT_TO_CALENDAR_SQL = f"""
WITH p AS (SELECT station_code, {_PARSED} AS ts FROM readings_raw),
k AS (SELECT station_code, ts, {_DATE_ID.format(t='ts')} AS date_id FROM p),
c AS (SELECT station_code,
             count(*) FILTER (WHERE date_id IS NOT NULL AND date_id NOT BETWEEN 20230101 AND 20261231) AS outside,
             count(*) FILTER (WHERE ts IS NULL) AS unparseable
      FROM k GROUP BY ALL)
SELECT * FROM c WHERE outside > 0 OR unparseable > 0
"""

#: Both layouts by column name: the raw rows themselves, restated for DuckDB.
UNION_BATCHES_SQL = "SELECT source_file, line_no, station_code, grootheid, value_cm FROM readings_raw"

#: Process type counts per raw code, restated for DuckDB.
PROCESS_TYPE_COUNTS_SQL = """
SELECT station_code, count(*) AS total,
       count(*) FILTER (WHERE proces_type = 'meting') AS observed,
       count(*) FILTER (WHERE proces_type = 'verwachting') AS forecast,
       first(timestamp ORDER BY source_file, line_no) AS first_timestamp,
       last(timestamp ORDER BY source_file, line_no) AS last_timestamp
FROM readings_raw GROUP BY ALL
"""

#: Quality code and status profile, restated for DuckDB.
QUALITY_STATUS_PROFILE_SQL = f"""
SELECT station_code, {_QUALITY} AS quality_code, status, count(*) AS rows FROM readings_raw GROUP BY ALL
"""

#: Coverage of the expected readings per listed station, restated for DuckDB.
COVERAGE_REPORT_SQL = f"""
WITH l AS (SELECT *, row_number() OVER () AS pos FROM station_list),
s AS (SELECT code, arg_min(name, pos) AS name, arg_min(river, pos) AS river FROM l
      WHERE code IS NOT NULL AND NOT regexp_full_match(code, '\\s*') GROUP BY code),
a AS (SELECT station_code AS code, count(*) AS n FROM readings_raw WHERE proces_type = 'meting' GROUP BY ALL),
r AS (SELECT s.code AS station_code, s.name AS station_name, s.river, coalesce(a.n, 0) AS actual_meting,
             170784 AS expected,
             coalesce({half_up_sql('CAST(coalesce(a.n, 0) * 100 AS DECIMAL(38,6))', '170784')}, 0.0) AS coverage_pct
      FROM s LEFT JOIN a USING (code))
SELECT station_code, station_name, river, actual_meting, CAST(expected AS BIGINT) AS expected, coverage_pct,
       CAST(row_number() OVER (ORDER BY coverage_pct, station_code COLLATE "C") AS INTEGER) AS order_no
FROM r
"""

#: Entries per river, restated for DuckDB.
STATIONS_PER_RIVER_SQL = "SELECT coalesce(river, 'Unknown') AS river, count(*) AS stations FROM station_list GROUP BY ALL"

#: Missing or empty fields of the station list, restated for DuckDB.
VALIDATE_STATIONS_SQL = """
WITH l AS (SELECT CASE WHEN code IS NULL OR regexp_full_match(code, '\\s*') THEN '???' ELSE code END AS shown, * FROM station_list)
SELECT shown AS code, 'code' AS field FROM l WHERE code IS NULL OR regexp_full_match(code, '\\s*')
UNION ALL SELECT shown, 'name' FROM l WHERE name IS NULL OR regexp_full_match(name, '\\s*')
UNION ALL SELECT shown, 'river' FROM l WHERE river IS NULL OR regexp_full_match(river, '\\s*')
"""
