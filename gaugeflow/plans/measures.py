"""Measure, seasonal and series jobs over the warehouse facts and stations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import joins, measures, quality, reports, series
from gaugeflow.plans.warehouse import FIRST_LOADABLE_SQL
from gaugeflow.session import run_folder, use_utc
from gaugeflow.sources.warehouse import read_table

#: End of the trailing window by default: the last reading slot of the loaded period.
DEFAULT_AS_OF = "2026-03-31 23:50:00"


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, base, n) for n in names]


def avg_level(spark: SparkSession, base: str) -> DataFrame:
    """Mean observed level per station and year."""
    return measures.avg_level(*_tables(spark, base, "fact_readings", "dim_station"))


def max_level(spark: SparkSession, base: str) -> DataFrame:
    """Highest observed level per station and year."""
    return measures.max_level(*_tables(spark, base, "fact_readings", "dim_station"))


def total_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Observed level rows per station and year."""
    return measures.total_measurements(*_tables(spark, base, "fact_readings", "dim_station"))


def days_above_yellow(spark: SparkSession, base: str) -> DataFrame:
    """Days at or above the yellow alarm level per station and year."""
    return measures.days_above_yellow(*_tables(spark, base, "fact_readings", "dim_station", "alarm_levels"))


def days_above_orange(spark: SparkSession, base: str) -> DataFrame:
    """Days at or above the orange alarm level per station and year."""
    return measures.days_above_orange(*_tables(spark, base, "fact_readings", "dim_station", "alarm_levels"))


def yoy_level_delta(spark: SparkSession, base: str) -> DataFrame:
    """Yearly mean level and its change from the previous year, per station."""
    return measures.yoy_level_delta(*_tables(spark, base, "fact_readings", "dim_station"))


def weekly_seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Mean observed level per station and ISO week."""
    return measures.weekly_seasonality(*_tables(spark, base, "fact_readings", "dim_station"))


def flood_season_summary(spark: SparkSession, base: str) -> DataFrame:
    """Flood-season mean, maximum and days above the limit per station."""
    return measures.flood_season_summary(*_tables(spark, base, "fact_readings", "dim_station"))


def threshold_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Days above each station limit per station and year."""
    return measures.threshold_matrix(*_tables(spark, base, "fact_readings", "dim_station"))


def breach_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of observed readings above the slightly-raised limit per station and year."""
    return measures.breach_rate(*_tables(spark, base, "fact_readings", "dim_station"))


def breach_rate_by_season(spark: SparkSession, base: str) -> DataFrame:
    """Share of observed readings above the slightly-raised limit per station and season."""
    return measures.breach_rate_by_season(*_tables(spark, base, "fact_readings", "dim_station"))


def top_breaching_station(spark: SparkSession, base: str) -> DataFrame:
    """The station with the most days above its limit, per year."""
    return measures.top_breaching_station(*_tables(spark, base, "fact_readings", "dim_station"))


def flood_spells(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive days above the limit per station."""
    return measures.flood_spells(*_tables(spark, base, "fact_readings", "dim_station"))


def level_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of observed level per station and year."""
    return measures.level_quantiles_approx(*_tables(spark, base, "fact_readings", "dim_station"))


def distinct_days_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct station-days with observed levels per river."""
    return measures.distinct_days_approx(*_tables(spark, base, "fact_readings", "dim_station"))


def reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps of more than one 10-minute step in observed series."""
    return series.reading_gaps(*_tables(spark, base, "fact_readings"))


def missing_days(spark: SparkSession, base: str) -> DataFrame:
    """Days without observed levels inside each station's span."""
    return series.missing_days(*_tables(spark, base, "fact_readings"))


def forecast_error(spark: SparkSession, base: str) -> DataFrame:
    """Forecast error against observations by station, quantity, hour and season."""
    return series.forecast_error(*_tables(spark, base, "fact_readings", "dim_station"))


def rating_curve_fit(spark: SparkSession, base: str) -> DataFrame:
    """Power-law fit of discharge on level per station."""
    return series.rating_curve_fit(*_tables(spark, base, "fact_readings"))


def rating_curve_from_raw(spark: SparkSession, base: str) -> DataFrame:
    """Power-law fit of discharge on level per station from the conformed landed readings.

    The raw readings are conformed and reduced to the first loadable row per
    fact key, exactly as a load would keep them, and the fit runs on those.
    """
    from gaugeflow.operators import warehouse as wh

    raw, dim = _tables(spark, base, "readings_raw", "dim_station")
    return series.rating_curve_fit(wh.first_loadable(wh.classify_raw(raw, dim)))


def trailing_window(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows of the last 7 days before the end of the loaded period."""
    (fact,) = _tables(spark, base, "fact_readings")
    kept = series.trailing_window(fact, DEFAULT_AS_OF, 7)
    return kept.select("station_id", "measured_at", "proces_type", "grootheid", "value_cm")


def with_station(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows with their station's code, name, river and region."""
    fact, dim = _tables(spark, base, "fact_readings", "dim_station")
    return (joins.with_station(fact, dim)
            .select("station_id", "measured_at", "proces_type", "grootheid", "code", "name", "river", "region"))


def rows_per_station(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows per station, zeros included."""
    return quality.rows_per_station(*_tables(spark, base, "fact_readings", "dim_station"))


def station_day_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The station-day rollup, written partitioned by year and read back."""
    (fact,) = _tables(spark, base, "fact_readings")
    path = os.path.join(run_folder(spark, "station_days"), "station_day_rollup")
    write_station_days(reports.station_day_rollup(fact), path)
    rolled = spark.read.parquet(path)
    return rolled.select("station_id", "grootheid", "proces_type", "date_id", "rows", "readings",
                         "sum_value", "max_value")


def write_station_days(rollup: DataFrame, path: str) -> None:
    """Write the station-day rollup partitioned by year (``date_id`` div 10000)."""
    (rollup.withColumn("year", F.floor(F.col("date_id") / 10000).cast("int"))
           .write.mode("overwrite").partitionBy("year").parquet(path))


_DAY = "CAST(timezone('UTC', f.measured_at) AS DATE)"
_OBS = "f.proces_type = 'meting' AND f.grootheid = 'WATHTE'"

#: Mean observed level per station and year, restated for DuckDB.
AVG_LEVEL_SQL = f"""
SELECT d.code, year({_DAY}) AS year, CAST(avg(f.value_cm) AS DOUBLE) AS avg_cm
FROM fact_readings f JOIN dim_station d USING (station_id) WHERE {_OBS} GROUP BY ALL
"""

#: Highest observed level per station and year, restated for DuckDB.
MAX_LEVEL_SQL = f"""
SELECT d.code, year({_DAY}) AS year, max(f.value_cm) AS max_cm
FROM fact_readings f JOIN dim_station d USING (station_id) WHERE {_OBS} GROUP BY ALL
"""

#: Observed level rows per station and year, restated for DuckDB.
TOTAL_MEASUREMENTS_SQL = f"""
SELECT d.code, year({_DAY}) AS year, count(*) AS measurements
FROM fact_readings f JOIN dim_station d USING (station_id) WHERE {_OBS} GROUP BY ALL
"""


def _alarm_sql(level: str) -> str:
    return f"""
SELECT d.code, year({_DAY}) AS year,
       CASE WHEN count(a.{level}) > 0
            THEN count(DISTINCT CASE WHEN f.value_cm >= a.{level} THEN {_DAY} END) END AS days_above
FROM fact_readings f JOIN dim_station d USING (station_id) LEFT JOIN alarm_levels a ON a.code = d.code
WHERE {_OBS} GROUP BY ALL
"""


#: Days at or above the yellow alarm level, restated for DuckDB.
DAYS_ABOVE_YELLOW_SQL = _alarm_sql("geel")

#: Days at or above the orange alarm level, restated for DuckDB.
DAYS_ABOVE_ORANGE_SQL = _alarm_sql("oranje")

#: Year-over-year change of the mean level, restated for DuckDB.
YOY_LEVEL_DELTA_SQL = f"""
WITH y AS ({AVG_LEVEL_SQL})
SELECT y.code, y.year, y.avg_cm, y.avg_cm - p.avg_cm AS delta_cm
FROM y LEFT JOIN y p ON p.code = y.code AND p.year = y.year - 1
"""

#: Mean level per ISO week, restated for DuckDB.
WEEKLY_SEASONALITY_SQL = f"""
SELECT d.code, CAST(isoyear({_DAY}) AS INTEGER) AS week_year, CAST(week({_DAY}) AS INTEGER) AS week,
       CAST(avg(f.value_cm) AS DOUBLE) AS avg_cm
FROM fact_readings f JOIN dim_station d USING (station_id) WHERE {_OBS} GROUP BY ALL
"""

#: Flood-season statistics, restated for DuckDB.
FLOOD_SEASON_SUMMARY_SQL = f"""
WITH s AS (
  SELECT d.code, d.licht_verhoogd AS lim, f.value_cm, {_DAY} AS day,
         CASE WHEN month({_DAY}) >= 11 THEN year({_DAY}) WHEN month({_DAY}) <= 3 THEN year({_DAY}) - 1 END AS season
  FROM fact_readings f JOIN dim_station d USING (station_id) WHERE {_OBS})
SELECT code, CAST(season AS INTEGER) AS season, CAST(avg(value_cm) AS DOUBLE) AS avg_cm, max(value_cm) AS max_cm,
       CASE WHEN max(lim) IS NOT NULL THEN count(DISTINCT CASE WHEN value_cm > lim THEN day END) END AS days_above
FROM s WHERE season IS NOT NULL GROUP BY ALL
"""

#: Days above each limit per station and year, restated for DuckDB.
THRESHOLD_MATRIX_SQL = f"""
WITH b AS (SELECT d.*, f.value_cm, {_DAY} AS day FROM fact_readings f JOIN dim_station d USING (station_id)
           WHERE {_OBS}),
u AS (UNPIVOT b ON verlaagd, normaal_min, normaal_max, licht_verhoogd, verhoogd, hoogwater, extreem_hoogwater
      INTO NAME limit_name VALUE limit_value)
SELECT code, year(day) AS year, limit_name,
       count(DISTINCT CASE WHEN value_cm > limit_value THEN day END) AS days_above
FROM u GROUP BY ALL
"""

#: Share of readings above the limit, restated for DuckDB.
BREACH_RATE_SQL = f"""
SELECT d.code, year({_DAY}) AS year, count(f.value_cm) AS readings,
       count(*) FILTER (WHERE f.value_cm > d.licht_verhoogd) AS above,
       CASE WHEN count(f.value_cm) > 0
            THEN (count(*) FILTER (WHERE f.value_cm > d.licht_verhoogd)) / count(f.value_cm) END AS rate
FROM fact_readings f JOIN dim_station d USING (station_id)
WHERE {_OBS} AND d.licht_verhoogd IS NOT NULL GROUP BY ALL
"""

#: Share of readings above the limit per season, restated for DuckDB.
BREACH_RATE_BY_SEASON_SQL = f"""
SELECT d.code,
       CASE WHEN month({_DAY}) IN (12, 1, 2) THEN 'winter' WHEN month({_DAY}) IN (3, 4, 5) THEN 'spring'
            WHEN month({_DAY}) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       count(f.value_cm) AS readings,
       count(*) FILTER (WHERE f.value_cm > d.licht_verhoogd) AS above,
       CASE WHEN count(f.value_cm) > 0
            THEN (count(*) FILTER (WHERE f.value_cm > d.licht_verhoogd)) / count(f.value_cm) END AS rate
FROM fact_readings f JOIN dim_station d USING (station_id)
WHERE {_OBS} AND d.licht_verhoogd IS NOT NULL GROUP BY ALL
"""

_THRESHOLD_DAYS = f"""
SELECT d.code, year({_DAY}) AS year, count(DISTINCT {_DAY}) AS days_above
FROM fact_readings f JOIN dim_station d USING (station_id)
WHERE {_OBS} AND f.value_cm > d.licht_verhoogd GROUP BY ALL
"""

#: Top station per year by days above the limit, restated for DuckDB.
TOP_BREACHING_STATION_SQL = f"""
WITH t AS ({_THRESHOLD_DAYS}),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY days_above DESC, code COLLATE "C") AS k FROM t)
SELECT year, code, days_above FROM r WHERE k = 1
"""

#: Runs of consecutive days above the limit, restated for DuckDB.
FLOOD_SPELLS_SQL = f"""
WITH t AS (SELECT DISTINCT d.code, {_DAY} AS day FROM fact_readings f JOIN dim_station d USING (station_id)
           WHERE {_OBS} AND f.value_cm > d.licht_verhoogd),
n AS (SELECT code, day, day - CAST(row_number() OVER (PARTITION BY code ORDER BY day) AS INTEGER) AS island FROM t)
SELECT code, min(day) AS spell_start, max(day) AS spell_end, CAST(count(*) AS INTEGER) AS days
FROM n GROUP BY code, island
"""

#: Gaps in observed series, restated for DuckDB.
READING_GAPS_SQL = """
WITH o AS (SELECT station_id, grootheid, measured_at,
                  lag(measured_at) OVER (PARTITION BY station_id, grootheid ORDER BY measured_at) AS prev
           FROM fact_readings WHERE proces_type = 'meting')
SELECT station_id, grootheid, prev AS gap_start, measured_at AS gap_end,
       CAST((epoch(measured_at) - epoch(prev)) // 60 // 10 - 1 AS BIGINT) AS missing_slots
FROM o WHERE prev IS NOT NULL AND epoch(measured_at) - epoch(prev) > 600
"""

#: Days without observed levels inside each station's span, restated for DuckDB.
MISSING_DAYS_SQL = """
WITH p AS (SELECT DISTINCT station_id, CAST(timezone('UTC', measured_at) AS DATE) AS day FROM fact_readings
           WHERE proces_type = 'meting' AND grootheid = 'WATHTE'),
s AS (SELECT station_id, min(day) AS lo, max(day) AS hi FROM p GROUP BY ALL),
e AS (SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT station_id, day AS missing_date FROM e ANTI JOIN p USING (station_id, day)
"""

#: Forecast error by hour and season, restated for DuckDB.
FORECAST_ERROR_SQL = """
WITH p AS (
  SELECT f.station_id, f.grootheid, f.measured_at, CAST(f.value_cm - o.value_cm AS DOUBLE) AS err
  FROM fact_readings f JOIN fact_readings o
    ON o.station_id = f.station_id AND o.grootheid = f.grootheid AND o.measured_at = f.measured_at
  WHERE f.proces_type = 'verwachting' AND o.proces_type = 'meting'
    AND f.value_cm IS NOT NULL AND o.value_cm IS NOT NULL)
SELECT d.code, p.grootheid, CAST(hour(timezone('UTC', p.measured_at)) AS INTEGER) AS hour,
       CASE WHEN month(timezone('UTC', p.measured_at)) IN (12, 1, 2) THEN 'winter'
            WHEN month(timezone('UTC', p.measured_at)) IN (3, 4, 5) THEN 'spring'
            WHEN month(timezone('UTC', p.measured_at)) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       count(*) AS pairs, avg(err) AS mean_error, avg(abs(err)) AS mean_abs_error
FROM p JOIN dim_station d USING (station_id) GROUP BY ALL
"""

#: Rating curve least-squares fit, restated for DuckDB.
RATING_CURVE_FIT_SQL = """
WITH l AS (SELECT station_id, measured_at, value_cm FROM fact_readings
           WHERE proces_type = 'meting' AND grootheid = 'WATHTE' AND value_cm > 0),
q AS (SELECT station_id, measured_at, value_cm FROM fact_readings
      WHERE proces_type = 'meting' AND grootheid = 'Q' AND value_cm > 0),
p AS (SELECT l.station_id, ln(CAST(l.value_cm AS DOUBLE)) AS x, ln(CAST(q.value_cm AS DOUBLE)) AS y
      FROM l JOIN q USING (station_id, measured_at))
SELECT station_id, count(*) AS pairs, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, regr_r2(y, x) AS r2
FROM p GROUP BY station_id HAVING count(*) >= 100
"""

#: Rating curve fit over the first loadable raw rows, restated for DuckDB.
RATING_CURVE_FROM_RAW_SQL = f"""
WITH first_rows AS ({FIRST_LOADABLE_SQL}),
l AS (SELECT station_id, measured_at, value_cm FROM first_rows
      WHERE proces_type = 'meting' AND grootheid = 'WATHTE' AND value_cm > 0),
q AS (SELECT station_id, measured_at, value_cm FROM first_rows
      WHERE proces_type = 'meting' AND grootheid = 'Q' AND value_cm > 0),
p AS (SELECT l.station_id, ln(CAST(l.value_cm AS DOUBLE)) AS x, ln(CAST(q.value_cm AS DOUBLE)) AS y
      FROM l JOIN q USING (station_id, measured_at))
SELECT station_id, count(*) AS pairs, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, regr_r2(y, x) AS r2
FROM p GROUP BY station_id HAVING count(*) >= 100
"""

#: The trailing 7-day window, restated for DuckDB.
TRAILING_WINDOW_SQL = """
SELECT station_id, measured_at, proces_type, grootheid, value_cm FROM fact_readings
WHERE measured_at BETWEEN TIMESTAMPTZ '2026-03-31 23:50:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2026-03-31 23:50:00+00'
"""

#: Facts with station attributes, restated for DuckDB.
WITH_STATION_SQL = """
SELECT f.station_id, f.measured_at, f.proces_type, f.grootheid, d.code, d.name, d.river, d.region
FROM fact_readings f JOIN dim_station d USING (station_id)
"""

#: Fact rows per station, restated for DuckDB.
ROWS_PER_STATION_SQL = """
SELECT d.code, count(f.station_id) AS rows FROM dim_station d LEFT JOIN fact_readings f USING (station_id) GROUP BY d.code
"""

#: The station-day rollup, restated for DuckDB.
STATION_DAY_ROLLUP_SQL = """
SELECT station_id, grootheid, proces_type, date_id, count(*) AS rows, count(value_cm) AS readings,
       sum(value_cm) AS sum_value, max(value_cm) AS max_value
FROM fact_readings GROUP BY ALL
"""


def upstream_lag(spark: SparkSession, base: str) -> DataFrame:
    """Travel time of level changes between neighbouring gauges on each river."""
    from gaugeflow.operators import hydrology

    return hydrology.upstream_lag(*_tables(spark, base, "fact_readings", "dim_station"))


def level_forecast_model(spark: SparkSession, base: str) -> DataFrame:
    """A 6-hour-ahead level model trained on earlier hours and scored on later ones, per station."""
    from gaugeflow.operators import hydrology

    return hydrology.level_forecast_model(*_tables(spark, base, "fact_readings", "dim_station"))


def discharge_series(spark: SparkSession, base: str) -> DataFrame:
    """The discharge of every gauge reading, completed by rating curves."""
    from gaugeflow.operators import hydrology

    return hydrology.discharge_series(*_tables(spark, base, "gauge_readings"))


#: Completed discharge series, restated for DuckDB.
DISCHARGE_SERIES_SQL = """
WITH p AS (SELECT gauge_id, level_cm, ln(CAST(level_cm AS DOUBLE)) AS x, ln(CAST(discharge_m3s AS DOUBLE)) AS y
           FROM gauge_readings WHERE level_cm > 0 AND discharge_m3s > 0),
c AS (SELECT gauge_id, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, min(level_cm) AS lo, max(level_cm) AS hi
      FROM p GROUP BY gauge_id HAVING count(*) >= 100 AND min(level_cm) < max(level_cm))
SELECT gauge_id, measured_at,
       CASE WHEN discharge_m3s IS NOT NULL THEN CAST(discharge_m3s AS DOUBLE)
            WHEN level_cm > 0 THEN exp(a + b * ln(CAST(level_cm AS DOUBLE))) END AS flow_m3s,
       CASE WHEN discharge_m3s IS NOT NULL THEN 'measured' WHEN b IS NULL OR level_cm IS NULL OR level_cm <= 0 THEN 'missing'
            WHEN level_cm BETWEEN lo AND hi THEN 'estimated' ELSE 'extrapolated' END AS source
FROM gauge_readings LEFT JOIN c USING (gauge_id)
"""
