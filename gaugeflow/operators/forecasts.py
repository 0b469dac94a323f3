"""Judging issued level forecasts: skill by lead time and the warning they gave before floods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.reports import LEVEL, select_series


#: Limits that a flood passes one after the other, lowest first.
ALERT_LIMITS = ("licht_verhoogd", "verhoogd", "hoogwater", "extreem_hoogwater")


def observed_levels(fact: DataFrame) -> DataFrame:
    """Observed water levels that have a value: station_id, measured_at, value_cm."""
    return (select_series(fact, LEVEL).where(F.col("value_cm").isNotNull())
            .select("station_id", "measured_at", "value_cm"))


def latest_before(observed: DataFrame, times: DataFrame) -> DataFrame:
    """Adds ``latest_cm`` to rows of (station_id, at): the latest observed level at or before ``at``, however old.

    A first window looks inside the station's day, a second one carries the
    last level of each day to later days.  So no task sorts all readings of a
    busy station; the second window holds one row per day.
    """
    timeline = (observed.select("station_id", F.col("measured_at").alias("at"), "value_cm", F.lit(0).alias("asked"))
                .unionByName(times.select("station_id", "at", F.lit(None).cast("decimal(18,6)").alias("value_cm"),
                                          F.lit(1).alias("asked")))
                .withColumn("day", F.to_date("at")))
    so_far = Window.partitionBy("station_id", "day").orderBy("at", "asked").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_day = timeline.withColumn("today_cm", F.last("value_cm", ignorenulls=True).over(so_far)).where("asked = 1")
    days = timeline.groupBy("station_id", "day").agg(
        F.max_by("value_cm", F.when(F.col("asked") == 0, F.col("at"))).alias("closing_cm"))
    earlier_days = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("station_id", "day", F.last("closing_cm", ignorenulls=True).over(earlier_days).alias("carried_cm"))
    return same_day.join(carried, ["station_id", "day"]).select(
        "station_id", "at", F.coalesce("today_cm", "carried_cm").alias("latest_cm"))


def forecast_skill(runs: DataFrame, fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Errors per station and lead hour, beside those of keeping the last level known at issue time.

    ``skill`` is the share of the baseline's error that the forecast avoids:
    below 0 the last observed level was the better forecast.  Forecasts
    without an observation at their time or before their issue are left out.
    """
    observed = observed_levels(fact)
    forecasts = runs.where(F.col("value_cm").isNotNull() & (F.col("valid_at") >= F.col("issued_at"))).select(
        "station_id", "issued_at", "valid_at", F.col("value_cm").alias("forecast_cm"))
    paired = forecasts.join(observed.withColumnRenamed("measured_at", "valid_at"), ["station_id", "valid_at"])
    issues = forecasts.select("station_id", F.col("issued_at").alias("at")).distinct()
    baseline = latest_before(observed, issues).where(F.col("latest_cm").isNotNull()).withColumnRenamed("at", "issued_at")
    error = (F.col("forecast_cm") - F.col("value_cm")).cast("double")
    scored = paired.join(baseline, ["station_id", "issued_at"]).select(
        "station_id", F.expr("(unix_micros(valid_at) - unix_micros(issued_at)) div 3600000000").cast("int").alias("lead_hours"),
        error.alias("error"), F.abs(F.col("latest_cm") - F.col("value_cm")).cast("double").alias("baseline"))
    means = scored.groupBy("station_id", "lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error"),
        F.avg("baseline").alias("baseline_error"))
    return means.join(dim_station.select("station_id", "code"), "station_id").select(
        "code", "lead_hours", "pairs", "mean_error", "mean_abs_error", "baseline_error",
        (1 - F.try_divide("mean_abs_error", "baseline_error")).alias("skill"))


def flood_warning_time(runs: DataFrame, fact: DataFrame, dim_station: DataFrame,
                       limit: str = "licht_verhoogd") -> DataFrame:
    """Per flood spell, how long before its first reading above the limit a forecast warned of it.

    A warning is a forecast above the limit for a day of the spell, issued
    before the level went above.  Spells without one keep NULLs.  Forecasts
    meet the spells through their days, an equality join on station and day.
    """
    limits = dim_station.select("station_id", "code", F.col(limit).alias("limit_cm"))
    above = observed_levels(fact).join(limits, "station_id").where(F.col("value_cm") > F.col("limit_cm"))
    days = above.groupBy("station_id", "code", "limit_cm", F.to_date("measured_at").alias("day")).agg(
        F.min("measured_at").alias("first_above"), F.max("value_cm").alias("peak_cm"))
    by_day = Window.partitionBy("station_id").orderBy("day")
    islands = days.withColumn("island", F.date_sub("day", F.row_number().over(by_day)))
    spells = islands.groupBy("station_id", "code", "limit_cm", "island").agg(
        F.min("day").alias("spell_start"), F.max("day").alias("spell_end"),
        F.min("first_above").alias("first_above"), F.max("peak_cm").alias("peak_cm"))
    spell_days = spells.select("station_id", "limit_cm", "spell_start", "first_above",
                               F.explode(F.sequence("spell_start", "spell_end")).alias("day"))
    warnings = (runs.where(F.col("value_cm").isNotNull())
                .select("station_id", "issued_at", "value_cm", F.to_date("valid_at").alias("day"))
                .join(spell_days, ["station_id", "day"])
                .where((F.col("value_cm") > F.col("limit_cm")) & (F.col("issued_at") < F.col("first_above")))
                .groupBy("station_id", "spell_start").agg(F.min("issued_at").alias("warned_at")))
    ahead = (F.unix_micros("first_above") - F.unix_micros("warned_at")) / F.lit(3600e6)
    return spells.join(warnings, ["station_id", "spell_start"], "left").select(
        "code", "spell_start", "spell_end", "first_above", "peak_cm", "warned_at", ahead.alias("warning_hours"))


def flood_outlook(runs: DataFrame, dim_station: DataFrame) -> DataFrame:
    """What the latest forecast run of each station says about its limits, and since when runs have warned.

    ``warned_since`` is the issue time of the first run in the unbroken series of warning runs that ends with the latest.
    Forecasts are first reduced to one row per run, so the window per station orders some four rows a day.
    """
    limits = dim_station.select("station_id", "code", *ALERT_LIMITS)
    value, limit = F.col("value_cm"), F.col("licht_verhoogd")
    per_run = (runs.where(F.col("valid_at") >= F.col("issued_at")).join(limits.select("station_id", "licht_verhoogd"), "station_id")
               .groupBy("station_id", "issued_at").agg(
                   F.min(F.when(value.isNotNull(), F.struct((-value).alias("depth"), "valid_at"))).alias("peak"),
                   F.min(F.when(value > limit, F.col("valid_at"))).alias("above_from")))
    station = Window.partitionBy("station_id")
    calm = F.max(F.when(F.col("above_from").isNull(), F.col("issued_at"))).over(station)
    latest = (per_run.withColumn("calm_at", calm).groupBy("station_id").agg(
        F.max(F.struct("issued_at", "peak", "above_from")).alias("run"),
        F.min(F.when(F.col("calm_at").isNull() | (F.col("issued_at") > F.col("calm_at")), F.col("issued_at"))).alias("warned_since")))
    peak_cm = (-F.col("run.peak.depth")).cast("decimal(18,6)")
    passed = [F.when(F.col("peak_cm") > F.col(name), name) for name in reversed(ALERT_LIMITS)]
    level = F.when(F.col("peak_cm").isNotNull(), F.coalesce(*passed, F.lit("normaal")))
    return latest.join(limits, "station_id").withColumn("peak_cm", peak_cm).select(
        "code", "run.issued_at", "peak_cm", F.col("run.peak.valid_at").alias("peak_at"), "run.above_from",
        level.alias("alert_level"), "warned_since")
