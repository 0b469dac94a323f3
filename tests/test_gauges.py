"""Discharge, flood waves, regular levels, outlooks and nearest stations, on made-up gauges with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators.catalogue import station_candidates
from gaugeflow.operators.forecasts import flood_outlook
from gaugeflow.operators.hydrology import discharge_series, flood_waves
from gaugeflow.operators.series import marked_spikes, regular_levels, spikes_per_station
from tests.builders import DIM_SCHEMA, facts, stations, ts


def test_discharge_follows_the_gauges_own_curve(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, hour, 100 + hour, 2 * (100 + hour) ** 2 / 1000) for hour in range(100)]  # flow = 0.002 * level ** 2
    rows += [(1, 200, 150, None), (1, 201, 300, None), (1, 202, None, None), (1, 203, -5, None), (1, 204, 150, -1)]
    rows += [(2, hour, 100 + hour, 5) for hour in range(99)] + [(2, 200, 120, None)]  # one pair too few
    rows += [(3, hour, 100, 5 + hour) for hour in range(120)] + [(3, 200, 100, None)]  # one level only
    number = lambda value: None if value is None else Decimal(str(value))
    table = spark.createDataFrame([(g, start + dt.timedelta(hours=h), number(level), number(flow)) for g, h, level, flow in rows],
                                  "gauge_id bigint, measured_at timestamp, level_cm decimal(18,6), discharge_m3s decimal(18,6)")
    found = discharge_series(table).orderBy("gauge_id", "measured_at").collect()
    assert len(found) == len(rows)
    later = [(r.gauge_id, r.flow_m3s, r.source) for r, row in zip(found, rows) if row[1] >= 200]
    assert later == [(1, pytest.approx(45, rel=1e-6), "estimated"), (1, pytest.approx(180, rel=1e-6), "extrapolated"), (1, None, "missing"),
                     (1, None, "missing"), (1, -1.0, "measured"), (2, None, "missing"), (3, None, "missing")]


def test_flood_waves_follow_the_first_peak_downstream(spark):
    def levels(gauge, start, values):
        return [(gauge, ts(start) + dt.timedelta(hours=h), None if v is None else Decimal(v)) for h, v in enumerate(values)]

    readings = spark.createDataFrame(
        levels(1, "2024-03-01 00:00", [100, 90, 180, 200, 200, None, 150])  # of equal levels the first is the peak
        + levels(1, "2024-04-01 00:00", [100, 149])  # rises too little
        + levels(1, "2024-05-01 00:00", [100, 160, 100])  # nothing follows
        + levels(2, "2024-03-01 00:00", [100, 100, 100, 100, 100, 100, 100, 170, 120])
        + levels(2, "2024-03-04 00:00", [100, 190, 120]),
        "gauge_id bigint, measured_at timestamp, level_cm decimal(18,6)")
    gauges = spark.createDataFrame([(1, 2, 8.0), (2, None, None)], "gauge_id bigint, downstream_id bigint, distance_km double")
    first, second = flood_waves(readings, gauges).orderBy("peak_at").collect()
    assert (first.peak_cm, first.rise_cm, first.next_rise_cm, first.travel_hours, first.speed_kmh) == (200, 110, 70, 4.0, 2.0)
    assert (second.peak_cm, second.next_peak_at, second.speed_kmh) == (160, None, None)


def test_levels_lose_spikes_and_short_gaps(spark):
    table = facts(spark, [(1, "2024-03-01 23:40", 100), (1, "2024-03-01 23:50", 300), (1, "2024-03-02 00:00", 110),
                          (1, "2024-03-02 00:05", 900), (1, "2024-03-02 00:10", None), (1, "2024-03-02 00:30", 140),
                          (1, "2024-03-02 03:40", 100)])
    marked = marked_spikes(table)
    assert [tuple(r) for r in spikes_per_station(marked).collect()] == [(1, 5, 1)]
    found = regular_levels(marked).orderBy("measured_at").collect()
    assert [(r.level_cm, r.source) for r in found[:6]] == [
        (100, "observed"), (105, "filled"), (110, "observed"), (120, "filled"), (130, "filled"), (140, "observed")]
    assert [(r.level_cm, r.source) for r in found[6:]] == [(None, "missing")] * 18 + [(100, "observed")]


def test_outlook_goes_back_to_the_first_warning_of_an_unbroken_series(spark):
    runs = [("2024-03-01 00:00", 250), ("2024-03-01 06:00", 150), ("2024-03-01 18:00", 210), ("2024-03-02 00:00", 220)]
    table = spark.createDataFrame(
        [(1, ts(issued), ts("2024-03-03 00:00"), Decimal(value)) for issued, value in runs]
        + [(1, ts("2024-03-02 00:00"), ts("2024-03-01 00:00"), Decimal(999)), (2, ts("2024-03-02 00:00"), ts("2024-03-03 00:00"), None)],
        "station_id bigint, issued_at timestamp, valid_at timestamp, value_cm decimal(18,6)")
    warned, unknown = flood_outlook(table, stations(spark, [(1, "a", "A", "R", 200), (2, "b", "B", "R", 200)])).select(
        "peak_cm", "alert_level", F.date_format("warned_since", "dd HH").alias("since")).orderBy("code").collect()
    assert tuple(warned) == (220, "licht_verhoogd", "01 18")
    assert tuple(unknown) == (None, None, None)


def test_candidates_get_the_nearest_station_at_any_distance(spark):
    catalogue = spark.createDataFrame(
        [(code, "WATHTE", "2026-01-01") for code in ("near", "far", "nowhere", "b", "near")] + [("near", "Q", "2025-01-01"), ("old", "WATHTE", "2019-01-01")],
        "CODE string, GROOTHEIDCODE string, TIJDSTIP_LAATSTE_METING string")
    positions = spark.createDataFrame([("near", 52.0, 179.99), ("far", -52.0, -10.0), ("nowhere", None, None)], "code string, lat double, lon double")
    places = [("c", 52.0, -179.99), ("b", 52.0, -179.99), ("d", 51.9, 179.0), ("e", None, 4.0)]
    network = spark.createDataFrame(
        [(n, code, code, "R", None, None if lat is None else Decimal(str(lat)), Decimal(str(lon)), *[None] * 7)
         for n, (code, lat, lon) in enumerate(places)], DIM_SCHEMA)
    found = {r.code: r for r in station_candidates(catalogue, positions, network).collect()}
    assert set(found) == {"near", "far", "nowhere"}
    assert (found["near"].nearest_code, found["near"].has_discharge) == ("b", True)  # across the date line
    assert found["near"].distance_km == pytest.approx(1.369, abs=0.001)
    assert found["far"].distance_km > 10_000
    assert (found["nowhere"].nearest_code, found["nowhere"].distance_km) == (None, None)
    nobody = station_candidates(catalogue, positions, network.limit(0)).collect()
    assert {r.code: r.nearest_code for r in nobody} == dict.fromkeys(("near", "far", "nowhere", "b"))
