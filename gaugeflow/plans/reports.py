"""Report jobs over the warehouse (facts plus station dimension)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import reports as ops
from gaugeflow.plans.oracle import half_up_sql
from gaugeflow.session import use_utc
from gaugeflow.sources.warehouse import read_table


def _facts_and_stations(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, base, "fact_readings"), read_table(spark, base, "dim_station")


def monthly_levels(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mean and maximum observed level per station (cm, 1 decimal)."""
    return ops.monthly_levels(*_facts_and_stations(spark, base))


def monthly_discharge(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mean and maximum observed discharge per station (m3/s, 1 decimal)."""
    return ops.monthly_discharge(*_facts_and_stations(spark, base))


def threshold_days(spark: SparkSession, base: str) -> DataFrame:
    """Days per station and year with an observed level above the slightly-raised limit."""
    return ops.threshold_days(*_facts_and_stations(spark, base))


def network_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the observed level data."""
    return ops.network_summary(*_facts_and_stations(spark, base))


def station_summary(spark: SparkSession, base: str) -> DataFrame:
    """All-time mean and maximum observed level per station with its limit."""
    return ops.station_summary(*_facts_and_stations(spark, base))


def _monthly_sql(quantity: str, avg_name: str, max_name: str) -> str:
    return f"""
WITH g AS (
  SELECT strftime(timezone('UTC', measured_at), '%Y-%m') AS month, station_id,
         sum(value_cm) AS total, count(value_cm) AS n, max(value_cm) AS peak
  FROM fact_readings WHERE proces_type = 'meting' AND grootheid = '{quantity}'
  GROUP BY ALL)
SELECT g.month, d.name, d.river, d.code,
       {half_up_sql('g.total', 'g.n')} AS {avg_name},
       CAST(round(g.peak, 1) AS DOUBLE) AS {max_name}
FROM g JOIN dim_station d USING (station_id)
"""


#: Monthly observed level statistics, restated for DuckDB.
MONTHLY_LEVELS_SQL = _monthly_sql("WATHTE", "avg_cm", "max_cm")

#: Monthly observed discharge statistics, restated for DuckDB.
MONTHLY_DISCHARGE_SQL = _monthly_sql("Q", "avg_m3s", "max_m3s")

#: Days above the slightly-raised limit per station and year, restated for DuckDB.
THRESHOLD_DAYS_SQL = """
SELECT d.name, d.river, d.code, year(CAST(timezone('UTC', f.measured_at) AS DATE)) AS year,
       count(DISTINCT CAST(timezone('UTC', f.measured_at) AS DATE)) AS days_above
FROM fact_readings f JOIN dim_station d USING (station_id)
WHERE f.proces_type = 'meting' AND f.grootheid = 'WATHTE' AND f.value_cm > d.licht_verhoogd
GROUP BY ALL
"""

#: One-row network summary, restated for DuckDB.
NETWORK_SUMMARY_SQL = """
SELECT count(DISTINCT f.station_id) AS total_stations, count(DISTINCT d.river) AS total_rivers,
       count(*) AS total_measurements,
       min(CAST(timezone('UTC', f.measured_at) AS DATE)) AS data_from,
       max(CAST(timezone('UTC', f.measured_at) AS DATE)) AS data_to
FROM fact_readings f JOIN dim_station d USING (station_id)
WHERE f.proces_type = 'meting' AND f.grootheid = 'WATHTE'
"""

#: All-time station summary with its presentation order, restated for DuckDB.
STATION_SUMMARY_SQL = f"""
WITH g AS (
  SELECT station_id, sum(value_cm) AS total, count(value_cm) AS n, max(value_cm) AS peak
  FROM fact_readings WHERE proces_type = 'meting' AND grootheid = 'WATHTE' GROUP BY ALL)
SELECT d.name, d.river, d.code, {half_up_sql('g.total', 'g.n')} AS avg_cm,
       CAST(round(g.peak, 1) AS DOUBLE) AS max_cm, d.licht_verhoogd AS threshold_cm,
       CAST(row_number() OVER (ORDER BY d.river COLLATE "C" NULLS LAST, d.name COLLATE "C" NULLS LAST,
                               d.code COLLATE "C") AS INTEGER) AS order_no
FROM g JOIN dim_station d USING (station_id)
"""
