"""Forecast jobs: how good the issued forecasts were and how early they warned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import forecasts
from gaugeflow.session import use_utc
from gaugeflow.sources.warehouse import read_table


def _tables(spark: SparkSession, base: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, base, name) for name in ("forecast_runs", "fact_readings", "dim_station")]


def forecast_skill(spark: SparkSession, base: str) -> DataFrame:
    """Forecast errors and skill against the last known level, per station and lead hour."""
    return forecasts.forecast_skill(*_tables(spark, base))


def flood_warning_time(spark: SparkSession, base: str) -> DataFrame:
    """Hours between the first warning of each flood spell and the level going above the limit."""
    return forecasts.flood_warning_time(*_tables(spark, base))


def flood_outlook(spark: SparkSession, base: str) -> DataFrame:
    """Whether, when and how far each station's level will rise above its limits, by its latest forecast."""
    use_utc(spark)
    return forecasts.flood_outlook(read_table(spark, base, "forecast_runs"), read_table(spark, base, "dim_station"))


_OBSERVED = """
SELECT station_id, measured_at, value_cm FROM fact_readings
WHERE proces_type = 'meting' AND grootheid = 'WATHTE' AND value_cm IS NOT NULL
"""

#: Skill per station and lead hour, restated for DuckDB.
FORECAST_SKILL_SQL = f"""
WITH o AS ({_OBSERVED}),
p AS (SELECT r.station_id, r.issued_at, r.valid_at, r.value_cm AS forecast, o.value_cm AS observed
      FROM forecast_runs r JOIN o ON o.station_id = r.station_id AND o.measured_at = r.valid_at
      WHERE r.value_cm IS NOT NULL AND r.valid_at >= r.issued_at),
b AS (SELECT p.*, o.value_cm AS latest FROM p ASOF JOIN o ON o.station_id = p.station_id AND p.issued_at >= o.measured_at),
m AS (SELECT station_id, CAST(floor((epoch_us(valid_at) - epoch_us(issued_at)) / 3600000000) AS INTEGER) AS lead_hours,
             count(*) AS pairs, avg(CAST(forecast - observed AS DOUBLE)) AS mean_error,
             avg(CAST(abs(forecast - observed) AS DOUBLE)) AS mean_abs_error,
             avg(CAST(abs(latest - observed) AS DOUBLE)) AS baseline_error
      FROM b GROUP BY ALL)
SELECT code, lead_hours, pairs, mean_error, mean_abs_error, baseline_error,
       1 - mean_abs_error / nullif(baseline_error, 0) AS skill
FROM m JOIN dim_station USING (station_id)
"""

#: Warning time per flood spell, restated for DuckDB.
FLOOD_WARNING_TIME_SQL = f"""
WITH a AS (SELECT d.station_id, d.code, d.licht_verhoogd AS lim, o.measured_at, o.value_cm,
                  CAST(timezone('UTC', o.measured_at) AS DATE) AS day
           FROM ({_OBSERVED}) o JOIN dim_station d USING (station_id) WHERE o.value_cm > d.licht_verhoogd),
n AS (SELECT *, day - CAST(dense_rank() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS island FROM a),
s AS (SELECT station_id, code, lim, min(day) AS spell_start, max(day) AS spell_end, min(measured_at) AS first_above,
             max(value_cm) AS peak_cm FROM n GROUP BY station_id, code, lim, island)
SELECT s.code, s.spell_start, s.spell_end, s.first_above, s.peak_cm, min(r.issued_at) AS warned_at,
       max(epoch_us(s.first_above) - epoch_us(r.issued_at)) / 3600000000.0 AS warning_hours
FROM s LEFT JOIN forecast_runs r ON r.station_id = s.station_id AND r.value_cm > s.lim AND r.issued_at < s.first_above
  AND CAST(timezone('UTC', r.valid_at) AS DATE) BETWEEN s.spell_start AND s.spell_end
GROUP BY ALL
"""

#: The latest forecast of each station against its limits, restated for DuckDB.
FLOOD_OUTLOOK_SQL = """
WITH f AS (SELECT * FROM forecast_runs JOIN dim_station USING (station_id) WHERE valid_at >= issued_at),
r AS (SELECT station_id, issued_at, coalesce(bool_or(value_cm > licht_verhoogd), false) AS warns FROM f GROUP BY ALL),
l AS (SELECT station_id, max(issued_at) AS issued_at FROM r GROUP BY ALL),
s AS (SELECT station_id, min(issued_at) AS warned_since FROM r
      WHERE NOT EXISTS (SELECT 1 FROM r AS later WHERE later.station_id = r.station_id AND later.issued_at >= r.issued_at
                        AND NOT later.warns) GROUP BY ALL),
p AS (SELECT station_id, code, issued_at, max(value_cm) AS peak_cm, min(valid_at) FILTER (value_cm > licht_verhoogd) AS above_from
      FROM f JOIN l USING (station_id, issued_at) GROUP BY ALL)
SELECT p.code, p.issued_at, peak_cm,
       (SELECT min(valid_at) FROM f WHERE f.station_id = p.station_id AND f.issued_at = p.issued_at AND value_cm = peak_cm) AS peak_at,
       above_from,
       CASE WHEN peak_cm IS NULL THEN NULL WHEN peak_cm > extreem_hoogwater THEN 'extreem_hoogwater'
            WHEN peak_cm > hoogwater THEN 'hoogwater' WHEN peak_cm > verhoogd THEN 'verhoogd'
            WHEN peak_cm > licht_verhoogd THEN 'licht_verhoogd' ELSE 'normaal' END AS alert_level, warned_since
FROM p JOIN dim_station USING (station_id) LEFT JOIN s USING (station_id)
"""
