"""Properties: idempotent loads, row accounting, partition independence, approximations, plans."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugeflow.operators import catalogue, hydrology, measures, quality, reports
from gaugeflow.operators.conform import conform_readings
from gaugeflow.operators.ranking import rank_within
from gaugeflow.sources.warehouse import read_table
from tests.builders import facts, stations


def test_results_do_not_depend_on_partitioning(spark, sf001):
    fact, dim = read_table(spark, sf001, "fact_readings"), read_table(spark, sf001, "dim_station")
    base = sorted(reports.station_summary(fact, dim).collect())
    shuffled = sorted(reports.station_summary(fact.repartition(13, "measured_at"), dim).collect())
    assert base == shuffled
    raw = read_table(spark, sf001, "readings_raw")
    a = sorted(quality.process_type_counts(raw).collect())
    b = sorted(quality.process_type_counts(raw.repartition(7)).collect())
    assert a == b


def test_quantiles_are_within_one_percent_of_rank(spark, sf001):
    fact, dim = read_table(spark, sf001, "fact_readings"), read_table(spark, sf001, "dim_station")
    approx = {(r.code, r.year): (r.p50_cm, r.p95_cm) for r in measures.level_quantiles_approx(fact, dim).collect()}
    obs = (reports.select_series(fact).join(dim.select("station_id", "code"), "station_id")
           .select("code", F.year("measured_at").alias("year"), F.col("value_cm").cast("double").alias("v"))
           .toPandas())
    for (code, year), group in obs.groupby(["code", "year"]):
        values = np.sort(group["v"].dropna().to_numpy())
        n = len(values)
        for q, got in zip((0.5, 0.95), approx[(code, year)]):
            if n == 0:
                assert got is None
                continue
            exact = math.ceil(q * n)
            ranks = np.nonzero(values == got)[0] + 1
            assert len(ranks) and min(abs(ranks - exact)) <= max(1, 0.01 * n)


def test_distinct_days_are_within_five_percent(spark, sf001):
    fact, dim = read_table(spark, sf001, "fact_readings"), read_table(spark, sf001, "dim_station")
    approx = {r.river: r.station_days for r in measures.distinct_days_approx(fact, dim).collect()}
    exact = (reports.select_series(fact).join(dim, "station_id")
             .groupBy("river").agg(F.count_distinct("station_id", "date_id").alias("n")).collect())
    for r in exact:
        assert abs(approx[r.river] - r.n) <= 0.05 * r.n


def test_rank_within_equals_a_window_numbering(spark):
    rows = [("big" if i % 3 else f"t{i % 5}", i % 17, f"c{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "term string, k int, code string")
    ranked = rank_within(df, ["term"], [F.col("k").desc(), F.col("code")])
    expected = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("term").orderBy(F.col("k").desc(), F.col("code"))))
    assert sorted(ranked.collect()) == sorted(expected.collect())


def test_find_stations_ranks_recent_first(spark):
    cat = spark.createDataFrame([("b.maas", "B", "WATHTE", "1", "2019-01-01 00:00:00"),
                                 ("a.maas", "A", "WATHTE", "1", "2025-03-01 00:00:00"),
                                 ("c.maas", "C", "Q", "1", "2026-01-01 00:00:00"),
                                 ("d.maas", "D", "T", "1", "2026-01-01 00:00:00")],
                                "CODE string, NAAM string, GROOTHEIDCODE string, WAARDE_LAATSTE_METING string, "
                                "TIJDSTIP_LAATSTE_METING string")
    got = [r.code for r in catalogue.find_stations(cat, catalogue.terms_frame(spark, ["maas"])).orderBy("rank").collect()]
    assert got == ["a.maas", "c.maas", "b.maas"]


def test_late_arrivals_match_a_brute_force(spark, sf001):
    raw = read_table(spark, sf001, "readings_raw")
    got = {r.station_code: r.late_rows for r in quality.late_arrivals(conform_readings(raw)).collect()}
    pdf = conform_readings(raw).where("measured_at IS NOT NULL").toPandas()
    keys = ["station_code", "grootheid", "proces_type", "hoedanigheid"]
    late = {}
    for _, g in pdf.groupby(keys, dropna=False):
        per_file = g.groupby("source_file")["measured_at"].max().sort_index()
        seen = per_file.cummax().shift(1)
        prior = g["source_file"].map(seen)
        n = int((g["measured_at"] < prior).sum())
        code = g["station_code"].iloc[0]
        late[code] = late.get(code, 0) + n
    assert got == late


def test_upstream_lag_recovers_a_known_delay(spark):
    hours = pd.date_range("2024-01-01", periods=400, freq="h", tz="UTC")
    rng = np.random.default_rng(7)
    wave = np.cumsum(rng.normal(0, 5, len(hours) + 10))
    rows = []
    for i, t in enumerate(hours):
        rows.append((1, t.strftime("%Y-%m-%d %H:%M"), 1000 + wave[i + 10]))
        rows.append((2, t.strftime("%Y-%m-%d %H:%M"), 500 + wave[i + 10 - 3]))
    dim = stations(spark, [(1, "up.r", "Up", "R", 1), (2, "down.r", "Down", "R", 1)])
    got = hydrology.upstream_lag(facts(spark, rows), dim).first()
    assert (got.upstream_code, got.downstream_code, got.lag_hours) == ("up.r", "down.r", 3)
    assert got.correlation > 0.99


def test_report_plans_broadcast_prune_and_stay_in_the_jvm(spark, sf001):
    fact, dim = read_table(spark, sf001, "fact_readings"), read_table(spark, sf001, "dim_station")
    plan = reports.monthly_levels(fact, dim)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PushedFilters: [IsNotNull(proces_type), IsNotNull(grootheid), EqualTo(proces_type,meting)" in plan
    assert "ReadSchema: struct<station_id:bigint,measured_at:timestamp,value_cm:decimal(18,6)" in plan
    for name in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert name not in plan


def test_bundle_round_trips_every_report_row(spark, sf001, scratch):
    import json

    from gaugeflow.plans.views import build_bundle, report_lists

    fact, dim = read_table(spark, sf001, "fact_readings"), read_table(spark, sf001, "dim_station")
    lines, sizes = build_bundle(spark, fact, dim, scratch)
    reports_now = report_lists(spark, fact, dim, os.path.join(scratch, "again"))
    parsed = {}
    for r in lines.collect():
        parsed.setdefault(r.list, []).append(json.loads(r.json))
    assert parsed["generated"][0]["generated"]
    for name, df in reports_now.items():
        want = sorted(json.dumps({k: (float(v) if hasattr(v, "as_tuple") else v) for k, v in row.asDict().items()},
                                 default=str, sort_keys=True) for row in df.collect())
        got = sorted(json.dumps(d, default=str, sort_keys=True) for d in parsed[name])
        assert got == want, name
    by_list = {r.list: r for r in sizes.collect()}
    total_bytes = sum(len(r.json) + 1 for r in lines.collect() if r.list != "generated")
    assert by_list["ALL"].bytes == total_bytes
    assert by_list["ALL"].rows == sum(len(v) for k, v in parsed.items() if k != "generated")


def test_level_model_beats_persistence_on_held_out_hours(spark):
    rng = np.random.default_rng(3)
    hours = pd.date_range("2024-01-01", periods=24 * 40, freq="h", tz="UTC")
    rows = []
    for sid in (1, 2):
        level, trend = 500.0, 0.0
        for t in hours:
            trend = 0.95 * trend + rng.normal(0, 1.0)
            level += trend
            rows.append((sid, t.strftime("%Y-%m-%d %H:%M"), round(level, 1)))
    dim = stations(spark, [(1, "a.r", "A", "R", 1), (2, "b.r", "B", "R", 1)])
    scores = hydrology.level_forecast_model(facts(spark, rows), dim, horizon_hours=6).collect()
    assert len(scores) == 2
    for s in scores:
        assert s.test_rows > 100 and s.skill > 0.2


def test_first_list_entry_follows_file_order_across_files(spark, scratch):
    folder = os.path.join(scratch, "station_list")
    schema = "code string, name string, river string, region string, notes string"
    spark.createDataFrame([("st.x", "First", "R", None, None)], schema).coalesce(1).write.parquet(
        os.path.join(folder, "a"))
    bigger = [("st.x", "Second", "R", None, None)] + [(f"st.{i}", f"N{i}", "R", None, "x" * 200)
                                                     for i in range(3000)]
    spark.createDataFrame(bigger, schema).coalesce(1).write.parquet(os.path.join(folder, "b"))
    listed = spark.read.option("recursiveFileLookup", "true").parquet(folder)
    first = {r.code: r.name for r in quality.listed_stations(listed).collect()}
    assert first["st.x"] == "First"
