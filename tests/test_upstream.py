"""Forecasts from upstream gauges: which rows they cover, how good they are, and that they do not look ahead."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gaugeflow.operators.upstream import forecast_levels, learn_changes, upstream_features
from gaugeflow.plans.levels import UPSTREAM_FORECAST_TARGETS_SQL, upstream_forecast
from gaugeflow.sources.warehouse import read_table
from tests.oracle import assert_same


def test_forecasts_beat_the_last_level_and_are_stored(spark, odd, scratch):
    found = upstream_forecast(spark, odd, folder=scratch)
    assert assert_same(found.drop("predicted_cm"), odd, UPSTREAM_FORECAST_TARGETS_SQL) > 0
    error = found.agg(F.avg(F.abs(F.col("predicted_cm") - F.col("observed_cm"))),
                      F.avg(F.abs(F.col("baseline_cm") - F.col("observed_cm"))), F.count_if(F.col("predicted_cm").isNull())).first()
    assert error[0] < 0.5 * float(error[1]) and error[2] == 0
    newest = spark.read.parquet(os.path.join(scratch, "newest"))
    assert newest.count() == newest.select("gauge_id").distinct().count() == found.select("gauge_id").distinct().count()


def test_later_levels_change_no_forecast(spark, odd):
    readings, gauges = read_table(spark, odd, "gauge_readings"), read_table(spark, odd, "river_gauges")
    river = gauges.where("downstream_id IS NOT NULL").first()["river"]
    gauges = gauges.where(F.col("river") == river)
    readings = readings.join(gauges.select("gauge_id"), "gauge_id", "left_semi")
    first, last = readings.agg(F.min("measured_at"), F.max("measured_at")).first()
    moment = first + (last - first) * 0.9
    later = F.col("measured_at") > F.lit(moment)
    changed = readings.withColumn("level_cm", F.when(later, F.col("level_cm") * 2 + 7).otherwise(F.col("level_cm")).cast("decimal(18,6)"))

    def forecasts(table):
        features = upstream_features(table, gauges)
        rows = forecast_levels(features.where("test"), learn_changes(features)).where(F.col("issued_at") <= F.lit(moment))
        return {(r.gauge_id, r.issued_at): round(r.predicted_cm, 6) for r in rows.collect()}

    before = forecasts(readings)
    assert before and forecasts(changed) == before


def test_no_gauges_and_too_few_levels(spark, odd):
    readings, gauges = read_table(spark, odd, "gauge_readings"), read_table(spark, odd, "river_gauges")
    features = upstream_features(readings.limit(0), gauges)
    assert forecast_levels(features, learn_changes(features)).count() == 0
    way = gauges.where("downstream_id IS NOT NULL").first()
    few = readings.where((F.col("gauge_id") == way.downstream_id) & F.col("level_cm").isNotNull()).limit(1)
    features = upstream_features(few, gauges)
    only = forecast_levels(features, learn_changes(features)).first()
    assert only.predicted_cm == float(only.baseline_cm)  # nothing learned: no change
