"""Jobs whose memory and file calls must not grow with the number of rows or stations; all rows are made up."""

from __future__ import annotations

from gaugeflow.operators import quality, upstream
from tests.builders import raw_rows, ts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def readings(spark, count):
    return raw_rows(spark, [(f"s{n % count}", f"2024-01-01T00:{n:02}:00Z", "1", "WATHTE", "meting" if n else "verwachting", "NAP",
                             "00", "ok", f"run{n % 2}/f", n) for n in range(12)])


def test_first_and_last_times_are_looked_up_for_few_rows(spark):
    counts = quality.process_type_counts(readings(spark, 1))
    assert [tuple(r) for r in counts.collect()] == [("s0", 12, 11, 1, "2024-01-01T00:00:00Z", "2024-01-01T00:11:00Z")]
    text = plan(quality.process_type_counts(readings(spark, 1)))
    assert 0 < text.index("partial_min_by(timestamp") < text.index("BroadcastHashJoin")


def test_late_readings_are_found_without_sorting_them(spark):
    rows = spark.createDataFrame([("a", "WATHTE", "meting", "NAP", "f1", ts("2024-01-01 02:00")),
                                  ("a", "WATHTE", "meting", "NAP", "f2", ts("2024-01-01 01:00"))],
                                 "station_code string, grootheid string, proces_type string, hoedanigheid string, "
                                 "source_file string, measured_at timestamp")
    assert [tuple(r) for r in quality.late_arrivals(rows).collect()] == [("a", 2, 1, 0.5, 60)]
    assert "SortMergeJoin" not in plan(quality.late_arrivals(rows))


def test_changes_upstream_meet_before_they_are_summed_up(spark):
    levels = spark.createDataFrame([(1, ts("2024-01-01 00:00"), 1.0)], "gauge_id bigint, measured_at timestamp, level_cm double")
    gauges = spark.createDataFrame([(1, 2), (2, None)], "gauge_id bigint, downstream_id bigint")
    assert "REPARTITION_BY_COL" in plan(upstream.upstream_features(levels, gauges))
