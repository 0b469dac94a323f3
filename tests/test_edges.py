"""Edge cases of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gaugeflow.functions.numbers import mean_half_up
from gaugeflow.operators import catalogue, conform, dimensions, measures, quality, reports, views
from tests.builders import RESPONSE_SCHEMA, facts, raw_rows, stations, ts


def _responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_sentinels_become_null_and_negatives_stay(spark):
    values = ["999998.9", "999999", "999999999", "NaN", "-45", "", None, "abc"]
    raw = raw_rows(spark, [("st.a", "2024-01-01T00:00:00Z", v, "WATHTE", "meting", "NAP", "00", None, "f", i)
                           for i, v in enumerate(values)])
    got = {r.line_no: r.value for r in conform.null_sentinels(raw).collect()}
    assert got[0] == Decimal("999998.900000") and got[4] == Decimal("-45.000000")
    assert all(got[i] is None for i in (1, 2, 3, 5, 6, 7))


def test_offset_times_fall_on_the_utc_date_and_bad_times_are_null(spark):
    texts = ["2023-01-01T00:30:00.000+01:00", "2024-05-01T13:20:00Z", "2023-02-30T10:00:00Z", "07-04-2026 07:00",
             "2025-06-01T12:00:00.000+0100x", "", "2023-01-01 00:30:00+01:00", "2024-01-01T24:00:00Z"]
    raw = raw_rows(spark, [("st.a", t, "1", None, "meting", "NAP", "0.0", None, "f", i) for i, t in enumerate(texts)])
    got = {r.line_no: r for r in conform.normalize_time(raw).collect()}
    assert got[0].date_id == 20221231
    assert got[1].date_id == 20240501
    assert all(got[i].measured_at is None and got[i].date_id is None for i in range(2, 8))
    conformed = {r.line_no: r for r in conform.conform_readings(raw).collect()}
    assert conformed[0].grootheid == "WATHTE" and conformed[0].quality_code == 0
    rejected = conform.restrict_to_calendar(raw).collect()
    assert rejected[0].outside == 1 and rejected[0].unparseable == 6


def test_both_layouts_union_by_name_without_shifting(spark):
    raw = raw_rows(spark, [
        ("st.a", "2024-01-01T00:00:00Z", "5", None, "meting", "NAP", "00", "s", "run0/st.a_3y.csv", 1),
        ("st.a", "2024-01-01T00:10:00Z", "6", "Q", "meting", "NVT", "00", "s", "run1/st.a_debiet_3y.csv", 1),
    ])
    old, new = conform.layout_batches(raw)
    assert "grootheid" not in old.columns
    merged = {r.source_file: r for r in conform.union_batches(old, new).collect()}
    assert merged["run0/st.a_3y.csv"].grootheid is None and merged["run0/st.a_3y.csv"].value_cm == "5"
    assert merged["run1/st.a_debiet_3y.csv"].grootheid == "Q"


def test_threshold_update_overwrites_with_null_and_reports_unknown_codes(spark):
    dim = stations(spark, [(1, "st.a", "A", "R", 100), (2, "st.b", "B", "R", 200)])
    limits = spark.createDataFrame(
        [("st.a", "A", None, None, None, None, None, None, None),
         ("st.x", "X", Decimal("1.0"), None, None, Decimal("5.0"), None, None, None)],
        "code string, naam string, " + ", ".join(f"{c} decimal(8,1)" for c in dimensions.LIMIT_COLUMNS))
    updated = {r.code: r.licht_verhoogd for r in dimensions.apply_thresholds(dim, limits).collect()}
    assert updated == {"st.a": None, "st.b": Decimal("200.0")}
    unknown = [r.code for r in dimensions.threshold_codes_without_station(dim, limits).collect()]
    assert unknown == ["st.x"]


def test_limit_equality_counts_only_for_alarm_days(spark):
    dim = stations(spark, [(1, "st.a", "A", "R", 100), (2, "st.b", "B", "R", None)])
    fact = facts(spark, [(1, "2024-01-01 10:00", 100), (2, "2024-01-01 10:00", 500)])
    alarms = spark.createDataFrame([("st.a", Decimal("100.0"), Decimal("150.0"), None)],
                                   "code string, geel decimal(8,1), oranje decimal(8,1), rood decimal(8,1)")
    assert reports.threshold_days(fact, dim).count() == 0
    yellow = {r.code: r.days_above for r in measures.days_above_yellow(fact, dim, alarms).collect()}
    assert yellow == {"st.a": 1, "st.b": None}
    orange = {r.code: r.days_above for r in measures.days_above_orange(fact, dim, alarms).collect()}
    assert orange == {"st.a": 0, "st.b": None}


def test_month_of_only_nulls_still_appears(spark):
    dim = stations(spark, [(1, "st.a", "A", "R", 100)])
    fact = facts(spark, [(1, "2024-01-01 10:00", None), (1, "2024-02-01 10:00", 50)])
    monthly = {r.month: (r.avg_cm, r.max_cm) for r in reports.monthly_levels(fact, dim).collect()}
    assert monthly == {"2024-01": (None, None), "2024-02": (50.0, 50.0)}
    summary = reports.network_summary(fact, dim).first()
    assert summary.total_measurements == 2 and summary.data_from == dt.date(2024, 1, 1)


def test_network_summary_of_nothing_is_zeros(spark):
    dim = stations(spark, [(1, "st.a", "A", "R", 100)])
    empty = facts(spark, [(1, "2024-01-01 10:00", 5, "Q")])
    row = reports.network_summary(empty, dim).first()
    assert (row.total_stations, row.total_rivers, row.total_measurements, row.data_from) == (0, 0, 0, None)


def test_mean_rounds_once_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.999999"), 20), (Decimal("-0.500000"), 2), (Decimal("0.150000"), 1),
                                (Decimal("1.000000"), 0)], "total decimal(38,6), n bigint")
    got = [r[0] for r in df.select(mean_half_up(F.col("total"), F.col("n"), 1)).collect()]
    assert got == [0.0, -0.3, 0.2, None]


def test_last_complete_coordinates_win(spark):
    dim = stations(spark, [(1, "st.a", "A", "R", 1), (2, "st.b", "B", "R", 1)])
    locs = spark.createDataFrame([(0, "st.a", "A", 51.5, 5.5), (1, "st.a", "A", 52.0, None),
                                  (2, "ST.B", "B", 50.0, 4.0)], "pos bigint, code string, name string, lat double, lon double")
    coords = {r.code: (r.lat, r.lon) for r in dimensions.extract_coordinates(locs, dim).collect()}
    assert coords == {"st.a": (51.5, 5.5)}
    applied = {r.code: (r.lat, r.found) for r in dimensions.apply_coordinates(dim, locs).collect()}
    assert applied == {"st.a": (Decimal("51.500000"), True), "st.b": (None, False)}


def test_search_matches_code_when_name_is_null_and_repeats_per_term(spark):
    cat = spark.createDataFrame([("haven.maas", None, "WATHTE", "2025-01-01 00:00:00"),
                                 ("dorp.rijn", "Dorp", "Q", None)],
                                "CODE string, NAAM string, GROOTHEIDCODE string, TIJDSTIP_LAATSTE_METING string")
    terms = catalogue.terms_frame(spark, ["Haven", "MAAS", "nergens"])
    found = sorted((r.term, r.code) for r in catalogue.search_catalogue(cat, terms).collect())
    assert found == [("Haven", "haven.maas"), ("MAAS", "haven.maas"), ("nergens", None)]


def test_grids_fill_gaps_with_null_or_zero(spark):
    monthly = spark.createDataFrame([("2024-01", "A", "R", "st.a", 1.0, 2.0), ("2024-02", "B", "R", "st.b", 3.0, 4.0)],
                                    "month string, name string, river string, code string, avg_cm double, max_cm double")
    grid = {(r.code, r.month): r.avg_cm for r in views.level_grid(monthly).collect()}
    assert grid == {("st.a", "2024-01"): 1.0, ("st.a", "2024-02"): None, ("st.b", "2024-01"): None,
                    ("st.b", "2024-02"): 3.0}
    days = spark.createDataFrame([("A", "R", "st.a", 2023, 4), ("B", "R", "st.b", 2024, 2)],
                                 "name string, river string, code string, year int, days_above bigint")
    tgrid = {(r.code, r.year): r.days_above for r in views.threshold_grid(days).collect()}
    assert tgrid[("st.a", 2024)] == 0 and tgrid[("st.b", 2024)] == 2


def test_slice_resets_a_station_outside_the_river(spark):
    summary = spark.createDataFrame([("A", "R1", "st.a"), ("B", "R2", "st.b"), ("C", "R1", "st.c")],
                                    "name string, river string, code string")
    assert {r.code for r in views.slice_rows(summary, "R1", "B").collect()} == {"st.a", "st.c"}
    assert {r.code for r in views.slice_rows(summary, "R1", "C").collect()} == {"st.c"}


def test_calendar_and_expected_readings_known_values(spark):
    cal = dimensions.date_dimension(spark)
    assert cal.count() == 1461
    first = cal.where("date_id = 20230101").first()
    assert (first.week, first.day_of_week, first.season) == (52, 7, "winter")
    again = dimensions.date_dimension(spark, existing=cal)
    assert again.count() == 1461
    periods = quality.expected_readings(spark).first()
    assert (periods.days, periods.expected) == (1186, 170784)


def test_coverage_percentages_round_half_up(spark):
    listed = spark.createDataFrame([(f"st.{i}", f"S{i}", "R", None, None) for i in range(4)],
                                   "code string, name string, river string, region string, notes string")
    counts = [4572, 174525, 174968, 175044]
    raw = spark.createDataFrame([(f"st.{i}", "meting") for i, n in enumerate(counts) for _ in range(n)],
                                "station_code string, proces_type string")
    got = {r.station_code: r.coverage_pct for r in quality.coverage_report(raw, listed, 170784).collect()}
    assert got == {"st.0": 2.7, "st.1": 102.2, "st.2": 102.4, "st.3": 102.5}


def test_yoy_delta_does_not_skip_a_missing_year(spark):
    dim = stations(spark, [(1, "st.a", "A", "R", 100)])
    fact = facts(spark, [(1, "2023-06-01 10:00", 10), (1, "2025-06-01 10:00", 30), (1, "2026-06-01 10:00", 35)])
    got = {r.year: r.delta_cm for r in measures.yoy_level_delta(fact, dim).collect()}
    assert got == {2023: None, 2025: None, 2026: 5.0}


def test_flood_spells_join_consecutive_days(spark):
    dim = stations(spark, [(1, "st.a", "A", "R", 100)])
    fact = facts(spark, [(1, "2024-01-01 10:00", 150), (1, "2024-01-02 23:50", 150), (1, "2024-01-03 10:00", 50),
                         (1, "2024-01-04 00:00", 101)])
    spells = sorted((r.spell_start, r.days) for r in measures.flood_spells(fact, dim).collect())
    assert spells == [(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 4), 1)]


def test_keyed_updates_add_missing_columns(spark):
    bare = spark.createDataFrame([(1, "st.a", "A", "R", None)],
                                 "station_id bigint, code string, name string, river string, region string")
    limits = spark.createDataFrame([("st.a", "A", None, None, None, Decimal("7.5"), None, None, None)],
                                   "code string, naam string, " + ", ".join(f"{c} decimal(8,1)"
                                                                            for c in dimensions.LIMIT_COLUMNS))
    assert dimensions.apply_thresholds(bare, limits).first().licht_verhoogd == Decimal("7.5")
    locs = spark.createDataFrame([(0, "st.a", "A", 51.25, 5.5)], "pos bigint, code string, name string, lat double, "
                                                                 "lon double")
    row = dimensions.apply_coordinates(bare, locs).first()
    assert (row.lat, row.lon, row.found) == (Decimal("51.250000"), Decimal("5.500000"), True)


def test_wide_grid_has_a_column_per_month(spark):
    monthly = spark.createDataFrame([("2024-01", "A", "R", "st.a", 1.0, 2.0), ("2024-02", "B", "R", "st.b", 3.0, 4.0)],
                                    "month string, name string, river string, code string, avg_cm double, max_cm double")
    rows = {r.code: r for r in views.wide(views.level_grid(monthly), "month", "avg_cm").collect()}
    assert rows["st.a"]["2024-01"] == 1.0 and rows["st.a"]["2024-02"] is None


def test_forecast_model_on_too_little_history_gives_no_scores(spark):
    from gaugeflow.operators import hydrology

    dim = stations(spark, [(1, "st.a", "A", "R", 100)])
    fact = facts(spark, [(1, "2024-01-01 10:00", 5), (1, "2024-01-01 11:00", 6)])
    assert hydrology.level_forecast_model(fact, dim).count() == 0


def test_find_stations_with_no_match_is_empty(spark):
    cat = spark.createDataFrame([("a.maas", "A", "WATHTE", "1", "2025-01-01 00:00:00")],
                                "CODE string, NAAM string, GROOTHEIDCODE string, WAARDE_LAATSTE_METING string, "
                                "TIJDSTIP_LAATSTE_METING string")
    found = catalogue.find_stations(cat, catalogue.terms_frame(spark, ["nergens"]))
    assert found.count() == 0 and "rank" in found.columns


def test_late_readings_are_judged_between_files(spark):
    raw = raw_rows(spark, [
        ("st.a", "2024-01-01T02:00:00Z", "1", "WATHTE", "meting", "NAP", "00", None, "run0/a.csv", 1),
        ("st.a", "2024-01-01T00:00:00Z", "1", "WATHTE", "meting", "NAP", "00", None, "run0/a.csv", 2),
        ("st.a", "2024-01-01T01:00:00Z", "1", "WATHTE", "meting", "NAP", "00", None, "run1/a.csv", 1),
        ("st.a", "2024-01-01T03:00:00Z", "1", "WATHTE", "meting", "NAP", "00", None, "run1/a.csv", 2),
        ("st.a", "2024-01-01T00:30:00Z", "1", "WATHTE", "verwachting", "NAP", "00", None, "run1/a.csv", 3),
    ])
    from gaugeflow.operators.conform import conform_readings

    late = {(r.source_file, r.line_no): (r.late, r.late_minutes)
            for r in quality.late_readings(conform_readings(raw)).collect()}
    assert late == {("run0/a.csv", 1): (False, None), ("run0/a.csv", 2): (False, None),
                    ("run1/a.csv", 1): (True, 60), ("run1/a.csv", 2): (False, None),
                    ("run1/a.csv", 3): (False, None)}
    summary = quality.late_arrivals(conform_readings(raw)).first()
    assert (summary.rows, summary.late_rows, summary.max_late_minutes) == (5, 1, 60)
