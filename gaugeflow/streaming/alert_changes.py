"""Alert changes from a stream of facts: every move of a station to another alert level.

Each micro-batch adds its readings to a store and works out again the days it
touched, so a late reading corrects what was reported for its day.  Only a
day's first reading, its changes and its closing level are kept as the result;
changes between days follow from these when the result is read.  Every batch
writes folders of its own number, so a batch repeated after a stop replaces
its own output.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.operators.forecasts import observed_levels
from gaugeflow.session import run_folder, use_utc
from gaugeflow.sources.warehouse import read_table, table_path

#: Limits that raise an alert, from low to high; below all of them a station is at ``normaal``.
ALERT_LIMITS = ("licht_verhoogd", "verhoogd", "hoogwater", "extreem_hoogwater")

READING_SCHEMA = "station_id bigint, measured_at timestamp, value_cm decimal(18,6), level string, day date, batch bigint, month int"
TURN_SCHEMA = ("station_id bigint, day date, measured_at timestamp, value_cm decimal(18,6), from_level string, "
               "level string, closing_level string, batch bigint")


def alert_level(value: Column) -> Column:
    """The last alert limit that a value exceeds; a NULL limit is never exceeded."""
    return reduce(lambda lower, name: F.when(value > F.col(name), F.lit(name)).otherwise(lower), ALERT_LIMITS, F.lit("normaal"))


def watch_batch(batch: DataFrame, batch_id: int, dim_station: DataFrame, store: str) -> None:
    """Add a batch's observed levels to ``store`` and work out the days it touches again."""
    spark = batch.sparkSession
    levels = observed_levels(batch).join(dim_station.select("station_id", *ALERT_LIMITS), "station_id").select(
        "station_id", "measured_at", "value_cm", alert_level(F.col("value_cm")).alias("level"),
        F.to_date("measured_at").alias("day"))
    month = (F.year("day") * 100 + F.month("day")).alias("month")
    readings = os.path.join(store, "readings")
    levels.select("*", month).write.mode("overwrite").partitionBy("month").parquet(
        os.path.join(readings, f"batch={batch_id}"))
    seen = spark.read.schema(READING_SCHEMA).parquet(readings).where(F.col("batch") <= batch_id)
    touched = seen.where(F.col("batch") == batch_id).select("month", "station_id", "day").distinct()
    in_day = Window.partitionBy("station_id", "day").orderBy("measured_at")
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turns = (seen.join(touched, ["month", "station_id", "day"], "left_semi")
             .select("station_id", "day", "measured_at", "value_cm", F.lag("level").over(in_day).alias("from_level"),
                     "level", F.last("level").over(whole_day).alias("closing_level"))
             .where(~F.col("from_level").eqNullSafe(F.col("level"))))
    turns.write.mode("overwrite").parquet(os.path.join(store, "turns", f"batch={batch_id}"))


def start_alert_watch(spark: SparkSession, facts: str, dim_station: DataFrame, store: str, checkpoint: str,
                      files_per_batch: int = 100, processing_time: str | None = None) -> StreamingQuery:
    """Watch the fact files at ``facts``: all that is there and then stop, or on and on at ``processing_time``."""
    use_utc(spark)
    table = spark.read.parquet(facts)
    folder, name = os.path.split(facts)
    source = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_batch)
    if [os.path.basename(file) for file in table.inputFiles()] == [name]:  # a stream reads folders, not single files
        source, facts = source.option("pathGlobFilter", name), folder
    stream = source.parquet(facts)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: watch_batch(batch, number, dim_station, store))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def reported_changes(spark: SparkSession, store: str, dim_station: DataFrame) -> DataFrame:
    """All alert changes known so far, each day as its latest batch left it."""
    turns = spark.read.schema(TURN_SCHEMA).parquet(os.path.join(store, "turns"))
    latest = turns.groupBy("station_id", "day").agg(F.max("batch").alias("batch"))
    current = turns.join(latest, ["station_id", "day", "batch"])
    by_day = Window.partitionBy("station_id").orderBy("day")
    openings = current.where(F.col("from_level").isNull()).withColumn("from_level", F.lag("closing_level").over(by_day))
    changes = current.where(F.col("from_level").isNotNull()).unionByName(
        openings.where(F.col("from_level") != F.col("level")))
    return changes.join(dim_station.select("station_id", "code"), "station_id").select(
        "code", F.col("measured_at").alias("changed_at"), "from_level", F.col("level").alias("to_level"), "value_cm")


def alert_changes(spark: SparkSession, base: str) -> DataFrame:
    """Stream the fact table through the alert watch; returns every change of alert level."""
    use_utc(spark)
    store, dim = run_folder(spark, "alerts"), read_table(spark, base, "dim_station")
    start_alert_watch(spark, table_path(base, "fact_readings"), dim, store, os.path.join(store, "checkpoint")).awaitTermination()
    return reported_changes(spark, store, dim)


#: Alert changes over the whole fact table, restated for DuckDB.
ALERT_CHANGES_SQL = """
WITH l AS (SELECT d.code, f.measured_at, f.value_cm,
                  CASE WHEN f.value_cm > d.extreem_hoogwater THEN 'extreem_hoogwater' WHEN f.value_cm > d.hoogwater THEN 'hoogwater'
                       WHEN f.value_cm > d.verhoogd THEN 'verhoogd' WHEN f.value_cm > d.licht_verhoogd THEN 'licht_verhoogd'
                       ELSE 'normaal' END AS level
           FROM fact_readings f JOIN dim_station d USING (station_id)
           WHERE f.proces_type = 'meting' AND f.grootheid = 'WATHTE' AND f.value_cm IS NOT NULL),
p AS (SELECT *, lag(level) OVER (PARTITION BY code ORDER BY measured_at) AS before FROM l)
SELECT code, measured_at AS changed_at, before AS from_level, level AS to_level, value_cm FROM p WHERE before <> level
"""
