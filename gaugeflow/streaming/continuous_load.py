"""Continuous fact load: landed raw files read as a stream, loaded in micro-batches.

Each micro-batch is conformed and rejected like a batch load and adds the first
row per key to a store that only grows (``sources.loads``).  It reads nothing
that was loaded before, so a batch costs the same however large the table is,
and a late reading rewrites nothing.  There is no watermark: a late reading is
accepted whenever its date is in the calendar.

``streamed_facts`` merges the batches when they are read: the first row in
ingest order wins whatever batch it came in.  ``merge_batches`` does so once for
all batches so far, which keeps reading cheap.

Exactly-once comes from two things: the stream's checkpoint records which
files each batch consumed, and a batch counts from the moment the store's list
names it.  Replayed, a finished batch changes nothing and another starts afresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.operators import warehouse as wh
from gaugeflow.session import use_utc
from gaugeflow.sources.loads import finish_load, finished_loads, read_loads, write_load

#: Schema of landed raw readings (text as read, plus ingest order).
RAW_SCHEMA = ("station_code string, timestamp string, value_cm string, grootheid string, proces_type string, "
              "hoedanigheid string, quality_code string, status string, source_file string, line_no bigint")

#: Schema of the stored rows: facts with the landed file and line they came from.
ACCEPTED_SCHEMA = ("station_id bigint, date_id int, measured_at timestamp, value_cm decimal(18,6), grootheid string, "
                   "proces_type string, hoedanigheid string, quality_code smallint, status string, year int, "
                   "ingest_file string, ingest_line bigint")

#: Schema of the stored rejects.
REJECT_SCHEMA = ("source_file string, line_no bigint, station_code string, measured_at timestamp, grootheid string, "
                 "proces_type string, hoedanigheid string, reject_reason string")

#: Names the loads that hold several batches.
MERGED = "merged-"


def store_batch(batch: DataFrame, batch_id: int, dim_station: DataFrame, store: str,
                accept: Callable[[DataFrame], DataFrame] = wh.first_loadable) -> None:
    """Add a micro-batch to the store: what ``accept`` makes of its rows, and its rejects.

    The landed files are read once for each: that costs less than keeping all rows of a large batch in between.
    """
    spark, load = batch.sparkSession, f"batch-{batch_id:09d}"
    done = finished_loads(spark, store)
    if load in done or any(name.startswith(MERGED) and name[len(MERGED):] >= load for name in done):
        return
    classified = wh.classify_raw(batch, dim_station)
    write_load(accept(classified), store, "accepted", load)
    write_load(wh.rejected_rows(classified), store, "rejects", load)
    finish_load(spark, store, load)


def streamed_facts(spark: SparkSession, store: str, loaded: DataFrame | None = None) -> DataFrame:
    """The facts that the stream added so far: the first row in ingest order of every key not in ``loaded``.

    A batch holds a key once at most, so its rows are brought together by key at once, not combined before.
    """
    rows = read_loads(spark, store, "accepted", ACCEPTED_SCHEMA).drop("load", "year").withColumnsRenamed(
        {"ingest_file": "source_file", "ingest_line": "line_no"})
    firsts = wh.as_fact_rows(wh.first_per_key(rows.repartition(*wh.FACT_KEY)))
    return firsts if loaded is None else firsts.join(loaded.select(*wh.FACT_KEY), list(wh.FACT_KEY), "left_anti")


def merge_batches(spark: SparkSession, store: str) -> None:
    """Replace all batches so far by one load with a single row per key; a stop in between changes nothing."""
    done = finished_loads(spark, store)
    if len(done) > 1:
        merged = MERGED + max(name.removeprefix(MERGED) for name in done)
        write_load(streamed_facts(spark, store), store, "accepted", merged)
        write_load(read_loads(spark, store, "rejects", REJECT_SCHEMA).drop("load"), store, "rejects", merged)
        finish_load(spark, store, merged, replaces=tuple(done))


def start_continuous_load(spark: SparkSession, landing: str, dim_station: DataFrame, store: str, checkpoint: str,
                          files_per_batch: int = 1, available_now: bool = True, processing_time: str | None = None,
                          accept: Callable[[DataFrame], DataFrame] = wh.first_loadable) -> StreamingQuery:
    """Start streaming landed raw Parquet files from ``landing`` into ``store``, which belongs to this checkpoint.

    With ``available_now`` the query processes everything landed so far and
    stops; otherwise it runs on ``processing_time`` triggers until stopped.
    """
    use_utc(spark)
    stream = (spark.readStream.format("parquet").schema(RAW_SCHEMA)
                   .option("maxFilesPerTrigger", files_per_batch).load(landing))
    writer = (stream.writeStream.queryName("continuous_load")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(lambda df, i: store_batch(df, i, dim_station, store, accept)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
