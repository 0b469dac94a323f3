"""Station-day totals kept up to date by loads, on small made-up rows and against reports from all facts."""

from __future__ import annotations

import os

import pytest

from gaugeflow.operators import reports
from gaugeflow.plans import station_days as sd
from gaugeflow.sources.loads import finished_loads, read_loads, write_load
from gaugeflow.sources.warehouse import read_table
from gaugeflow.streaming.continuous_load import ACCEPTED_SCHEMA
from tests.builders import facts, raw_rows, stations
from tests.oracle import canon


def test_late_readings_change_only_their_months(spark, scratch):
    dim, store = stations(spark, [(1, "a", "A", "Maas", 10), (2, "b", "B", "Maas", None)]), os.path.join(scratch, "store")
    sd.add_load(spark, store, "load-000000", facts(spark, [
        (1, "2024-01-01 00:00", 5), (1, "2024-01-02 00:00", 11), (1, "2024-02-01 00:00", 4), (1, "2024-01-01 00:10", 50, "Q")]))
    row = lambda code, day, value, line, quantity="WATHTE": (
        code, f"2024-{day}T01:00:00Z", value, quantity, "meting", "NVT" if quantity == "Q" else "NAP", "00", "ok", "f", line)
    raw = raw_rows(spark, [row("a", "01-01", "20", 1), row("a", "01-03", None, 2), row("b", "03-01", "7.25", 3), row("a", "02-01", "9", 4, "Q")])
    load = sd.add_new_readings(spark, store, raw, dim)
    days = read_loads(spark, store, "station_days", sd.DAYS_SCHEMA)
    assert sorted(tuple(r) for r in sd.touched_months(days, dim, load).collect()) == [
        ("a", "2024-01", 2, 8.0, 12.0, 11.0, 20.0, 1, 2), ("b", "2024-03", 1, None, 7.3, None, 7.3, None, None)]
    assert sd.wrong_station_days(spark, store).count() == 0
    again = sd.add_new_readings(spark, store, raw, dim)
    assert sd.touched_months(read_loads(spark, store, "station_days", sd.DAYS_SCHEMA), dim, again).count() == 0


def test_reports_from_totals_are_those_from_all_facts(spark, odd, scratch):
    store, dim = os.path.join(scratch, "store"), read_table(spark, odd, "dim_station")
    sd.report_update(spark, odd, store)
    load, fact = finished_loads(spark, store)[-1], read_loads(spark, store, "fact_readings", ACCEPTED_SCHEMA)
    for report in (reports.monthly_levels, reports.monthly_discharge, reports.threshold_days, reports.network_summary, reports.station_summary):
        kept = spark.read.parquet(os.path.join(store, "reports", load, report.__name__))
        assert canon(kept.collect()) == canon(report(fact, dim).collect()), report.__name__
    assert sd.report_update(spark, odd, store).count() == 0


def test_totals_without_their_facts_are_found(spark, odd, scratch):
    store = os.path.join(scratch, "store")
    sd.report_update(spark, odd, store)
    write_load(read_loads(spark, store, "station_days", sd.DAYS_SCHEMA).drop("load").limit(3), store, "station_days", "load-000001")
    with pytest.raises(ValueError, match="do not agree"):
        sd.report_update(spark, odd, store)
