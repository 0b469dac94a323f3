"""Dashboard jobs: report slices, orderings, filter values, grids and the JSON bundle."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import quality
from gaugeflow.operators import reports as rep
from gaugeflow.operators import views
from gaugeflow.plans.reports import MONTHLY_DISCHARGE_SQL, MONTHLY_LEVELS_SQL, STATION_SUMMARY_SQL, THRESHOLD_DAYS_SQL
from gaugeflow.session import run_folder, use_utc
from gaugeflow.sources.warehouse import read_table


def _facts(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, base, "fact_readings"), read_table(spark, base, "dim_station")


def slice_report(spark: SparkSession, base: str, river: str | None = None, station: str | None = None) -> DataFrame:
    """Station summary rows of a river and station slice (all rows when neither is chosen)."""
    return views.slice_report(rep.station_summary(*_facts(spark, base)), river, station)


def sort_summary(spark: SparkSession, base: str, column: str = "avg_cm", ascending: bool = False) -> DataFrame:
    """Station ranks by mean level, highest first."""
    return views.sort_summary(rep.station_summary(*_facts(spark, base)), column, ascending)


def facet_values(spark: SparkSession, base: str, river: str | None = None) -> DataFrame:
    """Rivers and station names for the report filters."""
    use_utc(spark)
    return views.facet_values(read_table(spark, base, "dim_station"), river)


def level_grid(spark: SparkSession, base: str, river: str | None = None, station: str | None = None) -> DataFrame:
    """Station by month grid of mean levels."""
    return views.level_grid(rep.monthly_levels(*_facts(spark, base)).checkpoint(), river, station)


def discharge_grid(spark: SparkSession, base: str, river: str | None = None, station: str | None = None) -> DataFrame:
    """Station by month grid of mean discharge."""
    facts = _facts(spark, base)
    return views.discharge_grid(rep.monthly_discharge(*facts).checkpoint(), river, station, rep.monthly_levels(*facts))


def threshold_grid(spark: SparkSession, base: str, river: str | None = None, station: str | None = None) -> DataFrame:
    """Station by year grid of days above the limit."""
    facts = _facts(spark, base)
    return views.threshold_grid(rep.threshold_days(*facts).checkpoint(), river, station, rep.monthly_levels(*facts))


def report_lists(spark: SparkSession, fact: DataFrame, dim_station: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The five dashboard reports from one shared station-day rollup of the observed facts.

    The rollup is written once (cutting lineage) and every report reads it,
    so the facts are scanned once instead of five times.
    """
    observed = fact.where(F.col("proces_type") == rep.OBSERVED).where(F.col("grootheid").isin(rep.LEVEL, rep.DISCHARGE))
    rolled = rep.daily_rollup(observed, keys=("station_id", "grootheid"))
    path = os.path.join(folder, "observed_station_days")
    rolled.write.mode("overwrite").partitionBy("grootheid").parquet(path)
    days = spark.read.schema(rolled.schema).parquet(path)
    levels = days.where(F.col("grootheid") == rep.LEVEL).drop("grootheid")
    discharge = days.where(F.col("grootheid") == rep.DISCHARGE).drop("grootheid")
    return {
        "summary": rep.network_summary(None, dim_station, levels),
        "water_levels": rep.monthly_levels(None, dim_station, levels),
        "discharge": rep.monthly_discharge(None, dim_station, discharge),
        "threshold_days": rep.threshold_days(None, dim_station, days=levels),
        "station_summary": rep.station_summary(None, dim_station, levels),
    }


def build_bundle(spark: SparkSession, fact: DataFrame, dim_station: DataFrame, folder: str,
                 built: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the dashboard's JSON document and return (lines, sizes).

    The part files of ``bundle_json``, joined in order, are the document.  The
    lines returned are its rows by list, with the build date as the first.
    """
    built = built or dt.date.today()
    lists = report_lists(spark, fact, dim_station, folder)
    lines = views.bundle_lines(lists)
    header = spark.createDataFrame([("generated", f'{{"generated":"{built.isoformat()}"}}')], "list string, json string")
    path = os.path.join(folder, "bundle")
    header.unionByName(lines).write.mode("overwrite").partitionBy("list").parquet(path)
    written = spark.read.parquet(path)
    rows = written.where(F.col("list") != "generated")
    views.bundle_document(rows, built.isoformat(), list(lists)).write.text(os.path.join(folder, "bundle_json"))
    sizes = views.bundle_sizes(rows)
    sizes.write.mode("overwrite").parquet(os.path.join(folder, "bundle_sizes"))
    return written, spark.read.parquet(os.path.join(folder, "bundle_sizes"))


def dashboard_build(spark: SparkSession, base: str) -> DataFrame:
    """Run the five reports and pack their rows, with the build date, into the dashboard bundle."""
    fact, dim = _facts(spark, base)
    lines, _ = build_bundle(spark, fact, dim, run_folder(spark, "dashboard"))
    return lines.select("list", "json")


def report_bundle(spark: SparkSession, base: str) -> DataFrame:
    """Rows and kilobytes per report list of the bundle, with oversize flags."""
    fact, dim = _facts(spark, base)
    _, sizes = build_bundle(spark, fact, dim, run_folder(spark, "bundle"))
    return sizes


def expected_readings(spark: SparkSession, base: str) -> DataFrame:
    """Expected 10-minute readings of the historical period; writes the loaded observed rows beside it."""
    use_utc(spark)
    periods = quality.expected_readings(spark)
    fact = read_table(spark, base, "fact_readings")
    observed = fact.where(F.col("proces_type") == "meting").groupBy(F.to_date("measured_at").alias("day")).count()
    per_period = (observed.join(periods, F.col("day").between(F.col("start_date"), F.col("end_date")))
                          .groupBy("start_date", "end_date").agg(F.sum("count").alias("loaded_meting")))
    side = periods.join(per_period, ["start_date", "end_date"], "left")
    side.write.mode("overwrite").parquet(os.path.join(run_folder(spark, "expected"), "expected_vs_loaded"))
    return periods


#: Summary rows without presentation order, restated for DuckDB.
SLICE_REPORT_SQL = f"SELECT name, river, code, avg_cm, max_cm, threshold_cm FROM ({STATION_SUMMARY_SQL})"

#: Ranks by mean level, highest first, restated for DuckDB.
SORT_SUMMARY_SQL = f"""
SELECT code, CAST(row_number() OVER (ORDER BY avg_cm DESC NULLS LAST, code COLLATE "C") AS INTEGER) AS rank
FROM ({STATION_SUMMARY_SQL})
"""

#: Filter values, restated for DuckDB.
FACET_VALUES_SQL = """
WITH v AS (SELECT DISTINCT 'river' AS kind, river AS value FROM dim_station WHERE river IS NOT NULL
           UNION SELECT DISTINCT 'station', name FROM dim_station WHERE name IS NOT NULL)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE "C") AS INTEGER) AS pos FROM v
"""

#: Station by month level grid, restated for DuckDB.
LEVEL_GRID_SQL = f"""
WITH m AS ({MONTHLY_LEVELS_SQL}),
g AS (SELECT c.code, t.month FROM (SELECT DISTINCT code FROM m) c, (SELECT DISTINCT month FROM m) t)
SELECT g.code, g.month, m.avg_cm FROM g LEFT JOIN m USING (code, month)
"""

#: Station by month discharge grid, restated for DuckDB.
DISCHARGE_GRID_SQL = f"""
WITH m AS ({MONTHLY_DISCHARGE_SQL}),
g AS (SELECT c.code, t.month FROM (SELECT DISTINCT code FROM m) c, (SELECT DISTINCT month FROM m) t)
SELECT g.code, g.month, m.avg_m3s FROM g LEFT JOIN m USING (code, month)
"""

#: Station by year threshold grid, restated for DuckDB.
THRESHOLD_GRID_SQL = f"""
WITH m AS ({THRESHOLD_DAYS_SQL}),
g AS (SELECT c.code, t.year FROM (SELECT DISTINCT code FROM m) c, (SELECT DISTINCT year FROM m) t)
SELECT g.code, g.year, coalesce(m.days_above, 0) AS days_above FROM g LEFT JOIN m USING (code, year)
"""

#: The default period and its expected readings, restated for DuckDB.
EXPECTED_READINGS_SQL = """
SELECT DATE '2023-01-01' AS start_date, DATE '2026-03-31' AS end_date, 1186 AS days, CAST(170784 AS BIGINT) AS expected
"""


def station_breach_map(spark: SparkSession, base: str) -> DataFrame:
    """Stations with coordinates and all-time days above the limit, for the overview map."""
    return views.station_breach_map(*_facts(spark, base))


def overview_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures: stations, rivers, readings, period and the top breaching station."""
    return views.overview_kpis(*_facts(spark, base))


def daily_levels(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean and maximum level per station with its limit, for trend charts."""
    return views.daily_levels(*_facts(spark, base))


#: Map points with all-time days above the limit, restated for DuckDB.
STATION_BREACH_MAP_SQL = """
WITH d AS (SELECT f.station_id, count(DISTINCT CAST(timezone('UTC', f.measured_at) AS DATE)) AS n
           FROM fact_readings f JOIN dim_station s USING (station_id)
           WHERE f.proces_type = 'meting' AND f.grootheid = 'WATHTE' AND f.value_cm > s.licht_verhoogd GROUP BY ALL)
SELECT s.code, s.name, s.river, s.lat, s.lon,
       CASE WHEN s.licht_verhoogd IS NOT NULL THEN coalesce(d.n, 0) END AS days_above
FROM dim_station s LEFT JOIN d USING (station_id)
"""

#: Headline figures, restated for DuckDB.
OVERVIEW_KPIS_SQL = """
WITH d AS (SELECT s.code, count(DISTINCT CAST(timezone('UTC', f.measured_at) AS DATE)) AS n
           FROM fact_readings f JOIN dim_station s USING (station_id)
           WHERE f.proces_type = 'meting' AND f.grootheid = 'WATHTE' AND f.value_cm > s.licht_verhoogd GROUP BY ALL),
t AS (SELECT code, n FROM d ORDER BY n DESC, code COLLATE "C" LIMIT 1),
s AS (SELECT count(DISTINCT f.station_id) AS total_stations, count(DISTINCT d.river) AS total_rivers,
             count(*) AS total_measurements,
             min(CAST(timezone('UTC', f.measured_at) AS DATE)) AS data_from,
             max(CAST(timezone('UTC', f.measured_at) AS DATE)) AS data_to
      FROM fact_readings f JOIN dim_station d USING (station_id)
      WHERE f.proces_type = 'meting' AND f.grootheid = 'WATHTE')
SELECT s.*, (SELECT code FROM t) AS top_station, (SELECT n FROM t) AS top_station_days FROM s
"""

#: Daily levels with the limit, restated for DuckDB.
DAILY_LEVELS_SQL = """
WITH g AS (
  SELECT s.code, CAST(timezone('UTC', f.measured_at) AS DATE) AS day, CAST(avg(f.value_cm) AS DOUBLE) AS avg_cm,
         max(f.value_cm) AS max_cm, s.licht_verhoogd AS limit_cm
  FROM fact_readings f JOIN dim_station s USING (station_id)
  WHERE f.proces_type = 'meting' AND f.grootheid = 'WATHTE' GROUP BY ALL)
SELECT *, CASE WHEN limit_cm IS NOT NULL THEN coalesce(max_cm > limit_cm, false) END AS above_limit FROM g
"""


def station_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Latest observed level per station and how far it lags the network."""
    return views.station_freshness(*_facts(spark, base))


#: Station freshness, restated for DuckDB.
STATION_FRESHNESS_SQL = """
WITH l AS (SELECT station_id, max(measured_at) AS last_measured_at, arg_max(value_cm, measured_at) AS last_value_cm,
                  count(*) AS rows
           FROM fact_readings WHERE proces_type = 'meting' AND grootheid = 'WATHTE' GROUP BY station_id),
j AS (SELECT d.code, d.name, d.river, l.* FROM l JOIN dim_station d USING (station_id)),
n AS (SELECT max(last_measured_at) AS newest FROM j)
SELECT code, name, river, last_measured_at, last_value_cm, rows,
       (epoch(n.newest) - epoch(last_measured_at)) / 3600.0 AS hours_behind,
       (epoch(n.newest) - epoch(last_measured_at)) / 3600.0 > 24 AS stale
FROM j, n
"""
