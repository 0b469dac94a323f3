"""Reports from station-day totals that every load keeps up to date.

The store holds facts and, per load, the totals that its rows add to each
station and day.  Totals of several loads add up, so a load never changes
earlier ones, late readings included, and facts and totals of a load come to
count together (``sources.loads``).  Reports then read station-days only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import mean_half_up, round_half_up
from gaugeflow.operators import reports
from gaugeflow.operators import warehouse as wh
from gaugeflow.plans.oracle import half_up_sql
from gaugeflow.plans.warehouse import WAREHOUSE_LOAD_SQL
from gaugeflow.session import run_folder, use_utc
from gaugeflow.sources.loads import finish_load, finished_loads, read_loads, write_load
from gaugeflow.sources.warehouse import read_table, with_lineage
from gaugeflow.streaming.continuous_load import ACCEPTED_SCHEMA

DAY_KEY = ("station_id", "grootheid", "proces_type", "date_id")
DAYS_SCHEMA = ("station_id bigint, grootheid string, proces_type string, date_id int, rows bigint, readings bigint, "
               "sum_value decimal(28,6), max_value decimal(18,6)")


def add_load(spark: SparkSession, store: str, load: str, facts: DataFrame) -> None:
    """Store new facts and their station-day totals; both count once both are written."""
    write_load(with_lineage(facts).select(*wh.FACT_COLUMNS, *wh.LINEAGE_COLUMNS), store, "fact_readings", load)
    written = spark.read.schema(ACCEPTED_SCHEMA).parquet(os.path.join(store, "fact_readings", f"load={load}"))
    write_load(reports.station_day_rollup(written), store, "station_days", load)
    finish_load(spark, store, load)


def add_new_readings(spark: SparkSession, store: str, raw: DataFrame, dim_station: DataFrame) -> str:
    """Load the raw readings whose keys the store lacks; returns the load's name. A second time it adds no rows."""
    classified = wh.classify_raw(raw, dim_station)
    stored = read_loads(spark, store, "fact_readings", ACCEPTED_SCHEMA)
    load = f"load-{len(finished_loads(spark, store)):06d}"
    write_load(wh.rejected_rows(classified), store, "rejects", load)
    add_load(spark, store, load, wh.stage_new_facts(classified, stored.where(wh.batch_reach(classified))))
    return load


def merged(days: DataFrame) -> DataFrame:
    """One row per station, series and day from the totals of any number of loads."""
    return days.groupBy(*DAY_KEY).agg(
        F.sum("rows").alias("rows"), F.sum("readings").alias("readings"),
        F.sum("sum_value").cast("decimal(28,6)").alias("sum_value"), F.max("max_value").alias("max_value"))


def station_days(spark: SparkSession, store: str) -> DataFrame:
    """The stored station-day totals of all facts."""
    return merged(read_loads(spark, store, "station_days", DAYS_SCHEMA))


def wrong_station_days(spark: SparkSession, store: str) -> DataFrame:
    """Stored totals that differ from those of the facts themselves, and totals that are missing."""
    kept = station_days(spark, store)
    true = reports.station_day_rollup(read_loads(spark, store, "fact_readings", ACCEPTED_SCHEMA)).select(*kept.columns)
    return kept.exceptAll(true).unionAll(true.exceptAll(kept))


def observed(days: DataFrame, quantity: str) -> DataFrame:
    """Station-days of one observed quantity, as the reports take them."""
    return reports.select_series(days, quantity).withColumn("day", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))


def write_reports(days: DataFrame, dim_station: DataFrame, folder: str) -> None:
    """The five dashboard reports from station-day totals, one table each."""
    levels, flows = observed(days, reports.LEVEL), observed(days, reports.DISCHARGE)
    for name, report in {
        "monthly_levels": reports.monthly_levels(None, dim_station, levels),
        "monthly_discharge": reports.monthly_discharge(None, dim_station, flows),
        "threshold_days": reports.threshold_days(None, dim_station, days=levels),
        "network_summary": reports.network_summary(None, dim_station, levels),
        "station_summary": reports.station_summary(None, dim_station, levels),
    }.items():
        report.write.mode("overwrite").parquet(os.path.join(folder, name))


def touched_months(days: DataFrame, dim_station: DataFrame, load: str) -> DataFrame:
    """Station-months to which a load added observed levels, with their figures before and after it.

    ``days`` are the totals per load.  Only the touched stations' days in those months are summed up.
    """
    levels = reports.select_series(days, reports.LEVEL).withColumn("month", F.expr("date_id div 100"))
    touched = levels.where((F.col("load") == load) & (F.col("rows") > 0)).select("station_id", "month").distinct()
    earlier = F.col("load") != load

    def kept(name: str, before: bool) -> F.Column:
        return F.when(earlier, F.col(name)) if before else F.col(name)

    per_day = levels.join(touched, ["station_id", "month"], "left_semi").groupBy("station_id", "month", "date_id").agg(
        F.sum(F.when(~earlier, F.col("rows"))).alias("added"),
        *[F.sum(kept(name, before)).alias(f"{name}_{when}") for name in ("readings", "sum_value")
          for when, before in (("before", True), ("after", False))],
        F.max(kept("max_value", True)).alias("peak_before"), F.max("max_value").alias("peak_after"))
    per_day = per_day.join(dim_station.select("station_id", "code", "licht_verhoogd"), "station_id")
    per_month = per_day.groupBy("code", "month", "licht_verhoogd").agg(
        F.sum("added").alias("added"),
        *[F.sum(f"{name}_{when}").alias(f"{name}_{when}") for name in ("readings", "sum_value") for when in ("before", "after")],
        *[F.max(f"peak_{when}").alias(f"peak_{when}") for when in ("before", "after")],
        *[F.count_if(F.col(f"peak_{when}") > F.col("licht_verhoogd")).alias(f"over_{when}") for when in ("before", "after")])
    text = F.concat_ws("-", F.col("month").cast("string").substr(1, 4), F.col("month").cast("string").substr(5, 2))
    return per_month.select(
        "code", text.alias("month"), "added",
        *[mean_half_up(F.col(f"sum_value_{when}"), F.col(f"readings_{when}"), 1).alias(f"avg_{when}") for when in ("before", "after")],
        *[round_half_up(F.col(f"peak_{when}"), 1).alias(f"max_{when}") for when in ("before", "after")],
        *[F.when(F.col("licht_verhoogd").isNotNull(), F.col(f"over_{when}")).alias(f"days_{when}") for when in ("before", "after")])


def report_update(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load new readings, bring totals and reports up to date and list the station-months that changed.

    ``store`` is the lasting folder (a new one for this run if not given); the first run starts it from the loaded
    facts.  A later run adds only what is new.  Totals that do not agree with the facts are an error.
    """
    use_utc(spark)
    store = store or os.path.join(run_folder(spark, "reports"), "store")
    dim = read_table(spark, base, "dim_station")
    if not finished_loads(spark, store):
        add_load(spark, store, "load-000000", read_table(spark, base, "fact_readings"))
    load = add_new_readings(spark, store, read_table(spark, base, "readings_raw"), dim)
    if not wrong_station_days(spark, store).isEmpty():
        raise ValueError(f"station-day totals in {store} do not agree with the facts")
    write_reports(station_days(spark, store), dim, os.path.join(store, "reports", load))
    return touched_months(read_loads(spark, store, "station_days", DAYS_SCHEMA), dim, load)


#: Station-months that the load touches, restated for DuckDB.
REPORT_UPDATE_SQL = f"""
WITH a AS (SELECT *, true AS new FROM ({WAREHOUSE_LOAD_SQL}) UNION ALL SELECT *, false FROM fact_readings),
o AS (SELECT d.code, d.licht_verhoogd AS lim, strftime(timezone('UTC', measured_at), '%Y-%m') AS month,
             CAST(timezone('UTC', measured_at) AS DATE) AS day, value_cm, new
      FROM a JOIN dim_station d USING (station_id) WHERE proces_type = 'meting' AND grootheid = 'WATHTE'),
g AS (SELECT code, month, lim, count(*) FILTER (new) AS added,
             sum(value_cm) FILTER (NOT new) AS s0, count(value_cm) FILTER (NOT new) AS n0, sum(value_cm) AS s1, count(value_cm) AS n1,
             max(value_cm) FILTER (NOT new) AS m0, max(value_cm) AS m1,
             count(DISTINCT day) FILTER (NOT new AND value_cm > lim) AS d0, count(DISTINCT day) FILTER (value_cm > lim) AS d1
      FROM o GROUP BY ALL)
SELECT code, month, added, {half_up_sql('s0', 'n0')} AS avg_before, {half_up_sql('s1', 'n1')} AS avg_after,
       CAST(round(m0, 1) AS DOUBLE) AS max_before, CAST(round(m1, 1) AS DOUBLE) AS max_after,
       CASE WHEN lim IS NOT NULL THEN d0 END AS days_before, CASE WHEN lim IS NOT NULL THEN d1 END AS days_after
FROM g WHERE added > 0
"""
