"""Operators on the time order of observed series: gaps, missing days, pairings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.times import calendar_season
from gaugeflow.operators.reports import DISCHARGE, FORECAST, LEVEL, OBSERVED, daily_rollup, select_series

STEP_MINUTES = 10


def utc_instant(value: dt.datetime | str):
    """A timestamp literal; naive datetimes and texts without offset are read as UTC."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_utc_timestamp(F.lit(value).cast("timestamp_ntz"), "UTC")


def trailing_window(fact: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Fact rows measured in ``[as_of - days, as_of]``, both ends included."""
    end = utc_instant(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    return fact.where(F.col("measured_at").between(start, end))


def reading_gaps(fact: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Consecutive observed readings more than one step apart, per station and quantity.

    Ordering happens inside each station-day (a window bounded by the 10-minute
    cadence); the step from one day's last reading to the next present day's
    first reading comes from a per-day summary, so no task orders a whole
    series.
    """
    obs = (fact.where(F.col("proces_type") == OBSERVED)
               .select("station_id", "grootheid", "measured_at", F.to_date("measured_at").alias("day")))
    in_day = Window.partitionBy("station_id", "grootheid", "day").orderBy("measured_at")
    within = obs.select("station_id", "grootheid", F.lag("measured_at").over(in_day).alias("gap_start"),
                        F.col("measured_at").alias("gap_end"))
    bounds = obs.groupBy("station_id", "grootheid", "day").agg(F.min("measured_at").alias("first"),
                                                               F.max("measured_at").alias("last"))
    by_day = Window.partitionBy("station_id", "grootheid").orderBy("day")
    across = bounds.select("station_id", "grootheid", F.lag("last").over(by_day).alias("gap_start"),
                           F.col("first").alias("gap_end"))
    seconds = F.unix_timestamp("gap_end") - F.unix_timestamp("gap_start")
    steps = F.floor(F.floor(seconds / 60) / step_minutes) - 1
    return (within.unionByName(across)
                  .where(F.col("gap_start").isNotNull() & (seconds > step_minutes * 60))
                  .select("station_id", "grootheid", "gap_start", "gap_end", steps.cast("bigint").alias("missing_slots")))


def padded_blocks(rows: DataFrame, time: str, length: dt.timedelta, margin: dt.timedelta) -> DataFrame:
    """Rows dealt over blocks of time, each with copies of the rows up to ``margin`` outside it.

    Adds ``at`` (the time in microseconds), ``block`` (where the block starts) and ``own`` (false for copies).  Windows
    that look no further than ``margin`` can so run per block, and no task has to order the whole series of a busy key.
    """
    micro = dt.timedelta(microseconds=1)
    size, reach = F.lit(length // micro), F.lit(margin // micro)

    def start(moment):
        return moment - F.pmod(moment, size)

    at = F.col("at")
    return (rows.withColumn("at", F.unix_micros(time))
                .withColumn("block", F.explode(F.sequence(start(at - reach), start(at + reach), size)))
                .withColumn("own", F.col("block") == start(at)))


def marked_spikes(fact: DataFrame, jump: float = 50) -> DataFrame:
    """Observed levels at full ten minutes per station and day (``block``), with ``spike`` for sensor errors.

    A spike lies more than ``jump`` cm above, or more than that below, both the reading before and the one after it,
    each at most an hour away.
    """
    hour = 3_600_000_000
    levels = (select_series(fact, LEVEL).where(F.col("value_cm").isNotNull())
              .where(F.pmod(F.unix_micros("measured_at"), F.lit(STEP_MINUTES * 60_000_000)) == 0)
              .select("station_id", "measured_at", "value_cm"))
    blocks = padded_blocks(levels, "measured_at", dt.timedelta(days=1), dt.timedelta(hours=1))
    order = Window.partitionBy("station_id", "block").orderBy("at")
    at, value = F.col("at"), F.col("value_cm")
    before, after = value - F.lag(value).over(order), value - F.lead(value).over(order)
    near = (at - F.lag(at).over(order) <= hour) & (F.lead(at).over(order) - at <= hour)
    spike = near & (((before > jump) & (after > jump)) | ((before < -jump) & (after < -jump)))
    return (blocks.withColumn("spike", F.coalesce(spike, F.lit(False))).where("own")
                  .select("station_id", "block", "at", F.col("value_cm").cast("double").alias("level"), "spike"))


def spikes_per_station(marked: DataFrame) -> DataFrame:
    """How many readings of each station are spikes, of how many; stations without spikes included."""
    return marked.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), F.count_if("spike").alias("spikes"))


def regular_levels(marked: DataFrame, reach: dt.timedelta = dt.timedelta(hours=3)) -> DataFrame:
    """A ten-minute series per station without its spikes, from the first to the last remaining reading.

    Steps between readings at most ``reach`` apart lie on the line between them (``filled``); the others have no level
    (``missing``).  Every reading brings the steps up to the next one.  That one is found within the day, or for the
    day's last reading from a summary with one row per day.
    """
    step = STEP_MINUTES * 60_000_000
    kept = marked.where(~F.col("spike")).select("station_id", "block", F.struct("at", "level").alias("here"))
    in_day = Window.partitionBy("station_id", "block").orderBy("here.at")
    within = kept.select("station_id", "here", F.lead("here").over(in_day).alias("then")).where("then IS NOT NULL")
    days = kept.groupBy("station_id", "block").agg(F.min("here").alias("first"), F.max("here").alias("here"))
    by_day = Window.partitionBy("station_id").orderBy("block")
    across = days.select("station_id", "here", F.lead("first").over(by_day).alias("then"))
    gap = F.coalesce(F.col("then.at") - F.col("here.at"), F.lit(step))
    steps = within.unionByName(across).withColumn("gap", gap).withColumn(
        "past", F.explode(F.sequence(F.lit(0).cast("long"), F.col("gap") - step, F.lit(step).cast("long"))))
    line = F.col("here.level") + (F.col("then.level") - F.col("here.level")) * F.col("past") / F.col("gap")
    short = F.col("gap") <= reach // dt.timedelta(microseconds=1)
    return steps.select(
        "station_id", F.timestamp_micros(F.col("here.at") + F.col("past")).alias("measured_at"),
        F.when(F.col("past") == 0, F.col("here.level")).when(short, line).alias("level_cm"),
        F.when(F.col("past") == 0, "observed").when(short, "filled").otherwise("missing").alias("source"))


def missing_days(fact: DataFrame) -> DataFrame:
    """Days inside each station's observed level span without any observed level row."""
    present = daily_rollup(select_series(fact, LEVEL)).select("station_id", "day")
    spans = present.groupBy("station_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    every = spans.select("station_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    return (every.join(present, ["station_id", "day"], "left_anti")
                 .select("station_id", F.col("day").alias("missing_date")))


def paired_kinds(fact: DataFrame) -> DataFrame:
    """Forecast and observed value of each station, quantity and time having both.

    One grouping on the key puts both kinds side by side, a single shuffle
    instead of the two a self-join would need.
    """
    valued = fact.where(F.col("value_cm").isNotNull() & F.col("proces_type").isin(OBSERVED, FORECAST))
    pairs = (valued.groupBy("station_id", "grootheid", "measured_at")
                   .agg(F.max(F.when(F.col("proces_type") == FORECAST, F.col("value_cm"))).alias("forecast"),
                        F.max(F.when(F.col("proces_type") == OBSERVED, F.col("value_cm"))).alias("observed")))
    return pairs.where(F.col("forecast").isNotNull() & F.col("observed").isNotNull())


def forecast_error(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Mean and mean absolute forecast error per station, quantity, UTC hour and season."""
    pairs = paired_kinds(fact).withColumn("error", (F.col("forecast") - F.col("observed")).cast("double"))
    grouped = (pairs.groupBy("station_id", "grootheid", F.hour("measured_at").alias("hour"),
                             calendar_season(F.month(F.to_date("measured_at"))).alias("season"))
                    .agg(F.count(F.lit(1)).alias("pairs"), F.avg("error").alias("mean_error"),
                         F.avg(F.abs("error")).alias("mean_abs_error")))
    return (grouped.join(dim_station.select("station_id", "code"), "station_id")
                   .select("code", "grootheid", "hour", "season", "pairs", "mean_error", "mean_abs_error"))


def rating_curve_fit(fact: DataFrame, min_pairs: int = 100) -> DataFrame:
    """Per station, least-squares fit of ln(discharge) = a + b ln(level) over simultaneous observations."""
    obs = fact.where((F.col("proces_type") == OBSERVED) & F.col("grootheid").isin(LEVEL, DISCHARGE)
                     & (F.col("value_cm") > 0))
    pairs = (obs.groupBy("station_id", "measured_at")
                .agg(F.max(F.when(F.col("grootheid") == LEVEL, F.col("value_cm"))).alias("level"),
                     F.max(F.when(F.col("grootheid") == DISCHARGE, F.col("value_cm"))).alias("discharge"))
                .where(F.col("level").isNotNull() & F.col("discharge").isNotNull()))
    x = F.ln(F.col("level").cast("double"))
    y = F.ln(F.col("discharge").cast("double"))
    fits = pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.regr_intercept(y, x).alias("a"),
        F.regr_slope(y, x).alias("b"),
        F.regr_r2(y, x).alias("r2"))
    return fits.where(F.col("pairs") >= min_pairs)
