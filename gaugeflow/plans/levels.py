"""Level series jobs: regular series without sensor errors, and flood waves on their way down a river."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import hydrology, series, upstream
from gaugeflow.session import run_folder, use_utc
from gaugeflow.sources.warehouse import read_table


def clean_levels(spark: SparkSession, base: str) -> DataFrame:
    """Regular ten-minute levels per station; writes how many spikes were removed from each."""
    use_utc(spark)
    marked = series.marked_spikes(read_table(spark, base, "fact_readings"))
    series.spikes_per_station(marked).write.parquet(os.path.join(run_folder(spark, "clean_levels"), "spikes_per_station"))
    return series.regular_levels(marked)


def flood_waves(spark: SparkSession, base: str) -> DataFrame:
    """Flood peaks of the river gauges, each followed to the next gauge downstream."""
    use_utc(spark)
    return hydrology.flood_waves(read_table(spark, base, "gauge_readings"), read_table(spark, base, "river_gauges"))


def upstream_forecast(spark: SparkSession, base: str, lead_hours: int = 24, folder: str | None = None) -> DataFrame:
    """Levels forecast from the gauges upstream, for the last fifth of each gauge's time, beside what was observed.

    ``folder`` gets the learned ``models``, which ``upstream.forecast_levels`` can use again, and the forecast from each
    gauge's newest level (``newest``).
    """
    use_utc(spark)
    work = run_folder(spark, "upstream_forecast")
    folder = folder or work
    upstream.upstream_features(read_table(spark, base, "gauge_readings"), read_table(spark, base, "river_gauges"),
                               lead_hours).write.parquet(os.path.join(work, "features"))
    features = spark.read.parquet(os.path.join(work, "features"))
    upstream.learn_changes(features).write.mode("overwrite").parquet(os.path.join(folder, "models"))
    models = spark.read.parquet(os.path.join(folder, "models"))
    newest = features.groupBy("gauge_id").agg(F.max("at").alias("at"))
    (upstream.forecast_levels(features.join(newest, ["gauge_id", "at"]), models, lead_hours).drop("observed_cm")
     .write.mode("overwrite").parquet(os.path.join(folder, "newest")))
    return upstream.forecast_levels(features.where("test AND later_cm IS NOT NULL"), models, lead_hours)


#: Regular levels without spikes, restated for DuckDB.
CLEAN_LEVELS_SQL = """
WITH o AS (SELECT station_id, measured_at, value_cm, lag(value_cm) OVER w AS v0, lead(value_cm) OVER w AS v1,
                  lag(measured_at) OVER w AS t0, lead(measured_at) OVER w AS t1
           FROM fact_readings WHERE proces_type = 'meting' AND grootheid = 'WATHTE' AND value_cm IS NOT NULL
                                AND epoch_us(measured_at) % 600000000 = 0
           WINDOW w AS (PARTITION BY station_id ORDER BY measured_at)),
k AS (SELECT station_id, measured_at, CAST(value_cm AS DOUBLE) AS v FROM o
      WHERE NOT coalesce(measured_at - t0 <= INTERVAL 1 HOUR AND t1 - measured_at <= INTERVAL 1 HOUR
                         AND (least(value_cm - v0, value_cm - v1) > 50 OR greatest(value_cm - v0, value_cm - v1) < -50), false)),
g AS (SELECT station_id, unnest(generate_series(min(measured_at), max(measured_at), INTERVAL 10 MINUTE)) AS t FROM k GROUP BY station_id),
b AS (SELECT g.*, k.measured_at AS t0, k.v AS v0 FROM g ASOF JOIN k ON g.station_id = k.station_id AND g.t >= k.measured_at),
n AS (SELECT b.*, k.measured_at AS t1, k.v AS v1 FROM b ASOF JOIN k ON b.station_id = k.station_id AND b.t <= k.measured_at)
SELECT station_id, t AS measured_at,
       CASE WHEN t = t0 THEN v0 WHEN t1 - t0 <= INTERVAL 3 HOUR
            THEN v0 + (v1 - v0) * (epoch_us(t) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS level_cm,
       CASE WHEN t = t0 THEN 'observed' WHEN t1 - t0 <= INTERVAL 3 HOUR THEN 'filled' ELSE 'missing' END AS source
FROM n
"""

#: Flood peaks and the next ones downstream, restated for DuckDB.
FLOOD_WAVES_SQL = """
WITH l AS (SELECT gauge_id, measured_at AS t, level_cm AS v, min(level_cm) OVER b AS low, max(level_cm) OVER b AS top,
                  max(level_cm) OVER a AS later
           FROM gauge_readings WHERE level_cm IS NOT NULL
           WINDOW b AS (PARTITION BY gauge_id ORDER BY measured_at
                        RANGE BETWEEN INTERVAL 48 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
                  a AS (PARTITION BY gauge_id ORDER BY measured_at RANGE BETWEEN CURRENT ROW AND INTERVAL 48 HOUR FOLLOWING)),
p AS (SELECT gauge_id, t, v, v - low AS rise FROM l WHERE v > top AND v >= later AND v - low >= 50),
n AS (SELECT p.*, distance_km, q.t AS next_at, q.rise AS next_rise,
             row_number() OVER (PARTITION BY p.gauge_id, p.t ORDER BY q.t) AS rank
      FROM p JOIN river_gauges g USING (gauge_id)
      LEFT JOIN p AS q ON q.gauge_id = g.downstream_id AND q.t BETWEEN p.t AND p.t + INTERVAL 96 HOUR
      WHERE downstream_id IS NOT NULL)
SELECT gauge_id, t AS peak_at, v AS peak_cm, rise AS rise_cm, next_at AS next_peak_at, next_rise AS next_rise_cm,
       (epoch_us(next_at) - epoch_us(t)) / 3600000000 AS travel_hours,
       distance_km / nullif((epoch_us(next_at) - epoch_us(t)) / 3600000000, 0) AS speed_kmh
FROM n WHERE rank = 1
"""

#: What the upstream forecast has to forecast, restated for DuckDB: all its columns but the forecast itself.
UPSTREAM_FORECAST_TARGETS_SQL = """
WITH l AS (SELECT gauge_id, measured_at AS t, level_cm FROM gauge_readings WHERE level_cm IS NOT NULL
             AND gauge_id IN (SELECT downstream_id FROM river_gauges WHERE downstream_id <> gauge_id)),
s AS (SELECT gauge_id, epoch_us(min(t)) AS lo, epoch_us(max(t)) AS hi FROM l GROUP BY gauge_id)
SELECT l.gauge_id, l.t AS issued_at, n.t AS valid_at, l.level_cm AS baseline_cm, n.level_cm AS observed_cm
FROM l JOIN s USING (gauge_id) JOIN l AS n ON n.gauge_id = l.gauge_id AND n.t = l.t + INTERVAL 24 HOUR
WHERE (epoch_us(l.t) - lo) * 5 >= (hi - lo) * 4
"""
