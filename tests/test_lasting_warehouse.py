"""A warehouse that outlives its jobs, late corrections and forecasts, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from gaugeflow.operators import forecasts
from gaugeflow.streaming.alert_changes import reported_changes, start_alert_watch
from tests.builders import  facts, stations, ts

HEADER = "station_code,timestamp,value_cm,grootheid,proces_type,hoedanigheid,quality_code,status"


def run_table(spark, rows):
    return spark.createDataFrame([(s, ts(i), ts(v), None if x is None else Decimal(x)) for s, i, v, x in rows],
                                 "station_id bigint, issued_at timestamp, valid_at timestamp, value_cm decimal(18,6)")


def test_late_reading_corrects_alert_changes(spark, scratch):
    dim = stations(spark, [(1, "a", "A", "Maas", 10)])
    source, store = os.path.join(scratch, "facts"), os.path.join(scratch, "store")
    watch = lambda: start_alert_watch(spark, source, dim, store, os.path.join(scratch, "checkpoint")).awaitTermination()
    seen = lambda: sorted((f"{r.changed_at:%d %H}", r.from_level, r.to_level) for r in reported_changes(spark, store, dim).collect())
    facts(spark, [(1, "2024-01-01 00:00", 5), (1, "2024-01-01 02:00", 5), (1, "2024-01-03 00:00", 11)]).write.parquet(source)
    watch()
    assert seen() == [("03 00", "normaal", "licht_verhoogd")]
    facts(spark, [(1, "2024-01-01 01:00", 12), (1, "2024-01-02 00:00", 12)]).write.mode("append").parquet(source)
    watch()
    watch()  # nothing new
    assert seen() == [("01 01", "normaal", "licht_verhoogd"), ("01 02", "licht_verhoogd", "normaal"),
                      ("02 00", "normaal", "licht_verhoogd")]


def test_forecast_skill_against_the_last_level(spark):
    dim = stations(spark, [(1, "a", "A", "Maas", 10)])
    observed = facts(spark, [(1, "2024-01-01 00:00", 4), (1, "2024-01-05 01:00", 8), (1, "2024-01-05 02:00", 4)])
    runs = run_table(spark, [(1, "2024-01-05 00:00", "2024-01-05 01:00", 7), (1, "2024-01-05 00:00", "2024-01-05 02:00", 5),
                             (1, "2023-12-31 00:00", "2024-01-01 00:00", 5), (1, "2024-01-05 00:00", "2024-01-05 03:00", 5)])
    assert sorted(tuple(r) for r in forecasts.forecast_skill(runs, observed, dim).collect()) == [
        ("a", 1, 1, -1.0, 1.0, 4.0, 0.75), ("a", 2, 1, 1.0, 1.0, 0.0, None)]


def test_warning_time_per_spell(spark):
    dim = stations(spark, [(1, "a", "A", "Maas", 10)])
    observed = facts(spark, [(1, "2024-01-02 12:00", 11), (1, "2024-01-03 01:00", 15), (1, "2024-01-09 00:00", 12)])
    runs = run_table(spark, [(1, "2024-01-02 00:00", "2024-01-03 05:00", 12), (1, "2024-01-01 00:00", "2024-01-02 05:00", 10),
                             (1, "2024-01-09 00:00", "2024-01-09 05:00", 12)])
    got = sorted(tuple(r) for r in forecasts.flood_warning_time(runs, observed, dim).select(
        "spell_start", "spell_end", "peak_cm", "warning_hours").collect())
    assert got == [(dt.date(2024, 1, 2), dt.date(2024, 1, 3), Decimal(15), 12.0),
                   (dt.date(2024, 1, 9), dt.date(2024, 1, 9), Decimal(12), None)]
