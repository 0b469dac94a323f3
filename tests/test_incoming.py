"""Loads, landed files and report slices on small hand-made rows."""

from __future__ import annotations

import os

import pytest

from gaugeflow.operators import series, views
from gaugeflow.plans.views import build_bundle
from tests.builders import facts, stations


def _raw(when, value="12", quantity="WATHTE", line=1):
    return ("a.kade", when, value, quantity, "meting", "NAP", "00", "Gecontroleerd", "run1/a.kade_3y.csv", line)


@pytest.fixture()
def dim(spark):
    return stations(spark, [(1, "a.kade", "Kade", "Maas", 100), (2, "b.brug", "Brug", "Maas", 100)])


def test_a_station_without_rows_in_a_report_shows_no_other(spark):
    days = spark.createDataFrame([("a.kade", "Kade", "Maas", 2024, 3)], "code string, name string, river string, year int, days_above bigint")
    levels = spark.createDataFrame([("Kade", "Maas"), ("Brug", "Maas"), ("Sluis", "Rijn")], "name string, river string")
    assert views.threshold_grid(days, "Maas", "Brug", levels).count() == 0
    assert views.threshold_grid(days, None, "Brug", levels).count() == 0
    assert views.threshold_grid(days, "Maas", "Sluis", levels).count() == 1  # not on the river: ignored


def test_the_dashboard_of_an_empty_warehouse_has_no_readings(spark, dim, scratch):
    written, _ = build_bundle(spark, facts(spark, []), dim, scratch)
    assert written.where("list = 'water_levels'").count() == 0


def test_trailing_window_includes_both_ends(spark):
    rows = facts(spark, [(1, "2024-05-01 00:00", 1), (1, "2024-05-03 00:00", 2), (1, "2024-05-08 00:00", 3),
                         (1, "2024-05-08 00:10", 4)])
    kept = series.trailing_window(rows, "2024-05-08 00:00:00", 5)
    assert sorted(int(r["value_cm"]) for r in kept.collect()) == [2, 3]
