"""Data-quality reports: coverage, row counts, profiles and list checks."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import mean_half_up, quality_code

#: Default coverage period of the historical fetch.
COVERAGE_PERIOD = (dt.date(2023, 1, 1), dt.date(2026, 3, 31))


def not_blank(col):
    """True when a text is neither NULL nor only white space."""
    return col.isNotNull() & ~col.rlike(r"^\s*$")


def with_list_order(df: DataFrame, name: str = "list_pos") -> DataFrame:
    """Add ``name``: a position that orders rows as they appear in their files.

    Taken directly on the scan: file path, then the split's start, then the
    row id, which counts up within a split.  (Row ids alone would follow
    Spark's packing of files, not their order.)  A table that is not a file
    scan is ordered by row id.
    """
    seq = F.monotonically_increasing_id()
    try:
        return df.withColumn(name, F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                                            seq.alias("seq")))
    except AnalysisException:
        return df.withColumn(name, F.struct(F.lit("").alias("file_path"), F.lit(0).cast("long").alias(
            "file_block_start"), seq.alias("seq")))


def listed_stations(station_list: DataFrame) -> DataFrame:
    """One row per distinct non-blank listed code; name, river and region from its first entry."""
    ordered = with_list_order(station_list)
    return (ordered.where(not_blank(F.col("code")))
                   .groupBy("code")
                   .agg(F.min_by(F.struct("name", "river", "region"), "list_pos").alias("first"),
                        F.min("list_pos").alias("list_pos"))
                   .select("code", "first.name", "first.river", "first.region", "list_pos"))


def expected_readings(spark: SparkSession, periods=(COVERAGE_PERIOD,), minutes: int = 10) -> DataFrame:
    """Days and expected readings (every ``minutes``) of each inclusive period."""
    rows = [(start, end) for start, end in periods]
    df = spark.createDataFrame(rows, "start_date date, end_date date")
    days = F.datediff("end_date", "start_date") + 1
    expected = F.floor(days.cast("bigint") * 1440 / minutes).cast("bigint")
    return df.select("start_date", "end_date", days.cast("int").alias("days"), expected.alias("expected"))


def coverage_report(raw: DataFrame, station_list: DataFrame, expected: int) -> DataFrame:
    """Per listed station: raw observed readings against ``expected``, lowest coverage first.

    Raw rows are counted as landed: every quantity, datum, sentinel and repeat.
    """
    actual = (raw.where(F.col("proces_type") == "meting")
                 .groupBy(F.col("station_code").alias("code"))
                 .agg(F.count(F.lit(1)).alias("actual_meting")))
    stations = listed_stations(station_list)
    joined = stations.join(actual, "code", "left")
    pct = F.coalesce(mean_half_up(F.col("actual_meting").cast("decimal(38,6)") * 100,
                                  F.lit(expected), 1), F.lit(0.0))
    out = joined.select(F.col("code").alias("station_code"), F.col("name").alias("station_name"), "river",
                        F.coalesce("actual_meting", F.lit(0)).cast("bigint").alias("actual_meting"),
                        F.lit(expected).cast("bigint").alias("expected"),
                        (pct if expected > 0 else F.lit(0.0)).alias("coverage_pct"))
    return out.withColumn("order_no", F.row_number().over(Window.orderBy("coverage_pct", "station_code")))


def rows_per_station(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Fact rows per station of the dimension, zeros included."""
    counts = fact.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"))
    return (dim_station.select("station_id", "code").join(counts, "station_id", "left")
            .select("code", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def process_type_counts(raw: DataFrame) -> DataFrame:
    """Per raw station code: total, observed and forecast rows, first and last timestamp in ingest order."""
    files = raw.groupBy("station_code", "source_file").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("proces_type") == "meting").alias("observed"),
        F.count_if(F.col("proces_type") == "verwachting").alias("forecast"),
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    stations = files.groupBy("station_code").agg(
        *[F.sum(c).alias(c) for c in ("total", "observed", "forecast")],
        F.min(F.struct("source_file", F.col("first_line").alias("line_no"))).alias("first"),
        F.max(F.struct("source_file", F.col("last_line").alias("line_no"))).alias("last"))
    # Texts are looked up for these two rows of each station only: taking them along would sort all rows in memory.
    ends = F.broadcast(stations.select("station_code", F.inline(F.array("first", "last"))).distinct())
    order = F.struct("source_file", "line_no")
    texts = (raw.select("station_code", "source_file", "line_no", "timestamp").join(ends, ["station_code", "source_file", "line_no"])
             .groupBy("station_code").agg(F.min_by("timestamp", order).alias("first_timestamp"),
                                          F.max_by("timestamp", order).alias("last_timestamp")))
    return stations.drop("first", "last").join(texts, "station_code", "left")


def quality_status_profile(raw: DataFrame) -> DataFrame:
    """Raw rows per station code, conformed quality code and status text (NULL is a group)."""
    return (raw.groupBy("station_code", quality_code(F.col("quality_code")).alias("quality_code"), "status")
               .agg(F.count(F.lit(1)).alias("rows")))


def stations_per_river(station_list: DataFrame) -> DataFrame:
    """Station-list entries per river; a missing river counts under 'Unknown'."""
    return (station_list.groupBy(F.coalesce("river", F.lit("Unknown")).alias("river"))
                        .agg(F.count(F.lit(1)).alias("stations")))


def validate_stations(station_list: DataFrame) -> DataFrame:
    """One row per entry and field (code, name, river) that is missing or empty; '???' for a missing code."""
    shown = F.when(not_blank(F.col("code")), F.col("code")).otherwise(F.lit("???"))
    fields = F.array(*[F.when(~not_blank(F.col(c)), F.lit(c)) for c in ("code", "name", "river")])
    return (station_list.select(shown.alias("code"), F.explode(fields).alias("field"))
                        .where(F.col("field").isNotNull()))


def catalogue_counts(catalogue: DataFrame, quantities: tuple[str, ...] = ("WATHTE", "Q")) -> DataFrame:
    """Catalogue rows in total ('ALL') and per requested quantity, zeros included."""
    counts = catalogue.agg(F.count(F.lit(1)).alias("all"),
                           *[F.count_if(F.col("GROOTHEIDCODE") == q).alias(f"q{i}")
                             for i, q in enumerate(quantities)])
    pairs = F.array(F.struct(F.lit("ALL").alias("grootheid"), F.col("all").alias("entries")),
                    *[F.struct(F.lit(q).alias("grootheid"), F.col(f"q{i}").alias("entries"))
                      for i, q in enumerate(quantities)])
    return counts.select(F.inline(pairs))


SERIES = ["station_code", "grootheid", "proces_type", "hoedanigheid"]


def late_readings(conformed: DataFrame) -> DataFrame:
    """Conformed rows with a readable time, marked ``late`` with the latest time landed before them.

    A series is station code, quantity, kind and datum.  Files land whole, in
    ingest order (run folder, then file name), so a reading is late when a
    file that landed before its own already held a later reading of the
    series; ``seen_max`` is that latest earlier time and ``late_minutes`` how
    far behind it the reading is.  The running maximum over files is taken
    on a per-file summary, so no task ever orders the readings of a series;
    the join holds that summary in memory and lets the readings pass.
    """
    rows = conformed.where(F.col("measured_at").isNotNull())
    file_max = rows.groupBy(*SERIES, "source_file").agg(F.max("measured_at").alias("file_max"))
    before = Window.partitionBy(*SERIES).orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    landed = file_max.select(*SERIES, "source_file", F.max("file_max").over(before).alias("seen_max"))
    late = F.coalesce(F.col("measured_at") < F.col("seen_max"), F.lit(False))
    minutes = (F.unix_timestamp("seen_max") - F.unix_timestamp("measured_at")) / 60
    return (rows.join(landed.hint("shuffle_hash"), [*SERIES, "source_file"])
                .withColumn("late", late)
                .withColumn("late_minutes", F.when(late, minutes).cast("bigint")))


def late_arrivals(conformed: DataFrame) -> DataFrame:
    """Per station: rows with a readable time, late rows, their share and the largest lateness in minutes.

    See ``late_readings`` for when a reading is late.
    """
    return (late_readings(conformed).groupBy("station_code")
                                    .agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_if("late").alias("late_rows"),
                                         F.max("late_minutes").alias("max_late_minutes"))
                                    .withColumn("late_share", F.col("late_rows") / F.col("rows"))
                                    .select("station_code", "rows", "late_rows", "late_share", "max_late_minutes"))
