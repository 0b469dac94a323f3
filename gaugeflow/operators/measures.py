"""Measures over observed water levels, grouped by station or calendar attributes.

Means, maxima and counts group the readings straight to the requested grain
(stations joined by broadcast first, one shuffle).  Day counts start from
the station-day rollup (``reports.daily_rollup``): a day's maximum decides
whether it went above a limit, and joins to limits and alarm levels happen
after that reduction, on station-days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.times import calendar_season, flood_season_year, iso_week, iso_week_year, iso_weekday
from gaugeflow.operators.reports import (
    LEVEL,
    daily_rollup,
    days_over_limit,
    observed_totals,
    select_series,
    threshold_days,
)

STATION_ATTRIBUTES = ("code", "name", "river", "region")

#: Calendar attributes of a UTC date, as the date dimension defines them.
CALENDAR_ATTRIBUTES = {
    "year": lambda d: F.year(d),
    "month": lambda d: F.month(d),
    "week": lambda d: F.weekofyear(d),
    "day_of_week": lambda d: iso_weekday(d),
    "season": lambda d: calendar_season(F.month(d)),
}

#: The seven station limits, from low to high water.
LIMIT_NAMES = ("verlaagd", "normaal_min", "normaal_max", "licht_verhoogd", "verhoogd", "hoogwater",
               "extreem_hoogwater")


def _group_columns(by: Sequence[str]) -> list[Column]:
    cols = []
    for name in by:
        if name in STATION_ATTRIBUTES:
            cols.append(F.col(name))
        elif name in CALENDAR_ATTRIBUTES:
            cols.append(CALENDAR_ATTRIBUTES[name](F.col("day")).alias(name))
        else:
            raise ValueError(f"cannot group observed levels by {name!r}")
    return cols


def _observed_days(fact: DataFrame, dim_station: DataFrame, by: Sequence[str], *extra: str) -> DataFrame:
    days = daily_rollup(select_series(fact, LEVEL))
    wanted = sorted({c for c in by if c in STATION_ATTRIBUTES} | set(extra))
    return days.join(dim_station.select("station_id", *wanted), "station_id")


def _mean(total: str = "sum_value", count: str = "readings") -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(count))


def grouped_levels(fact: DataFrame, dim_station: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows, readings, total and peak of observed levels per combination of ``by`` (one shuffle)."""
    wanted = sorted({c for c in by if c in STATION_ATTRIBUTES})
    stations = dim_station.select("station_id", *wanted)
    return observed_totals(fact, LEVEL, _group_columns(by), stations=stations)


def avg_level(fact: DataFrame, dim_station: DataFrame, by: Sequence[str] = ("code", "year")) -> DataFrame:
    """Mean observed level (unrounded) per combination of ``by``."""
    totals = grouped_levels(fact, dim_station, by)
    return totals.select(*by, F.try_divide(F.col("total").cast("double"), F.col("readings")).alias("avg_cm"))


def max_level(fact: DataFrame, dim_station: DataFrame, by: Sequence[str] = ("code", "year")) -> DataFrame:
    """Highest observed level per combination of ``by``."""
    return grouped_levels(fact, dim_station, by).select(*by, F.col("peak").alias("max_cm"))


def total_measurements(fact: DataFrame, dim_station: DataFrame, by: Sequence[str] = ("code", "year")) -> DataFrame:
    """Observed level rows (NULL values included) per combination of ``by``."""
    return grouped_levels(fact, dim_station, by).select(*by, F.col("rows").cast("bigint").alias("measurements"))


def days_at_alarm(fact: DataFrame, dim_station: DataFrame, alarms: DataFrame, level: str,
                  by: Sequence[str] = ("code", "year")) -> DataFrame:
    """Distinct days with an observed level at or above the station's alarm ``level``.

    NULL where no station of the group has that alarm level; 0 where it is
    never reached.
    """
    days = _observed_days(fact, dim_station, by, "code")
    levels = alarms.select("code", F.col(level).alias("alarm_level"))
    joined = days.join(levels, "code", "left")
    reached = F.when(F.col("max_value") >= F.col("alarm_level"), F.col("day"))
    return (joined.groupBy(*_group_columns(by))
                  .agg(F.when(F.count("alarm_level") > 0, F.count_distinct(reached)).alias("days_above")))


def days_above_yellow(fact, dim_station, alarms, by=("code", "year")):
    """Days at or above the yellow alarm level."""
    return days_at_alarm(fact, dim_station, alarms, "geel", by)


def days_above_orange(fact, dim_station, alarms, by=("code", "year")):
    """Days at or above the orange alarm level."""
    return days_at_alarm(fact, dim_station, alarms, "oranje", by)


def yoy_level_delta(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """A station's yearly mean level minus that of the previous calendar year.

    The previous year is found by value (``rangeBetween(-1, -1)``), so a
    missing year gives NULL instead of reaching back further.
    """
    yearly = avg_level(fact, dim_station, ("code", "year"))
    previous = Window.partitionBy("code").orderBy("year").rangeBetween(-1, -1)
    return yearly.select("code", "year", "avg_cm",
                         (F.col("avg_cm") - F.max("avg_cm").over(previous)).alias("delta_cm"))


def weekly_seasonality(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Mean observed level per station, ISO week-based year and ISO week."""
    stations = dim_station.select("station_id", "code")
    keys = [F.col("code"), iso_week_year(F.col("day")).alias("week_year"), iso_week(F.col("day")).alias("week")]
    totals = observed_totals(fact, LEVEL, keys, stations=stations)
    return totals.select("code", "week_year", "week",
                         F.try_divide(F.col("total").cast("double"), F.col("readings")).alias("avg_cm"))


def flood_season_summary(fact: DataFrame, dim_station: DataFrame, limit: str = "licht_verhoogd") -> DataFrame:
    """Per station and flood season (Nov-Mar, labelled by its first year): mean, maximum, days above the limit."""
    days = _observed_days(fact, dim_station, ("code",), limit)
    seasonal = days.withColumn("season", flood_season_year(F.col("day"))).where(F.col("season").isNotNull())
    above = F.when(F.first(limit, ignorenulls=True).isNotNull(),
                   F.count_if(F.col("max_value") > F.col(limit)))
    return (seasonal.groupBy("code", "season")
                    .agg(_mean().alias("avg_cm"), F.max("max_value").alias("max_cm"),
                         above.cast("bigint").alias("days_above")))


def threshold_matrix(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Days above each of the seven limits per station and year (stations' NULL limits skipped)."""
    days = _observed_days(fact, dim_station, ("code",), *LIMIT_NAMES)
    limits = F.array(*[F.struct(F.lit(n).alias("limit_name"), F.col(n).cast("decimal(8,1)").alias("limit_value"))
                       for n in LIMIT_NAMES])
    per_limit = (days.select("code", F.year("day").alias("year"), "max_value", F.inline(limits))
                     .where(F.col("limit_value").isNotNull()))
    return (per_limit.groupBy("code", "year", "limit_name")
                     .agg(F.count_if(F.col("max_value") > F.col("limit_value")).alias("days_above")))


def breach_rate(fact: DataFrame, dim_station: DataFrame, limit: str = "licht_verhoogd",
                period: str = "year") -> DataFrame:
    """Share of observed level readings above the station's limit, per station and ``period``.

    ``period`` is ``year`` (UTC year) or ``season`` (meteorological season of
    the UTC date, all years together).
    """
    observed = select_series(fact, LEVEL).select("station_id", "measured_at", "value_cm")
    stations = dim_station.where(F.col(limit).isNotNull()).select("station_id", "code", limit)
    joined = observed.join(stations, "station_id")
    day = F.to_date("measured_at")
    key = F.year(day) if period == "year" else calendar_season(F.month(day))
    counted = (joined.groupBy("code", key.alias(period))
                     .agg(F.count("value_cm").alias("readings"),
                          F.count_if(F.col("value_cm") > F.col(limit)).alias("above")))
    return counted.withColumn("rate", F.try_divide(F.col("above").cast("double"), F.col("readings")))


def breach_rate_by_season(fact: DataFrame, dim_station: DataFrame, limit: str = "licht_verhoogd") -> DataFrame:
    """Share of observed level readings above the station's limit, per station and meteorological season."""
    return breach_rate(fact, dim_station, limit, period="season")


def top_breaching_station(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Per year, the station with the most days above its limit; ties go to the smallest code."""
    days = threshold_days(fact, dim_station)
    best = F.min_by(F.struct("code", "days_above"), F.struct((-F.col("days_above")).alias("k"), F.col("code")))
    return days.groupBy("year").agg(best.alias("best")).select("year", "best.code", "best.days_above")


def flood_spells(fact: DataFrame, dim_station: DataFrame, limit: str = "licht_verhoogd") -> DataFrame:
    """Maximal runs of consecutive days above the limit, per station.

    Gaps-and-islands: consecutive days share ``day - row_number``.  The window
    holds one station's exceedance days, which the calendar bounds.
    """
    days = days_over_limit(fact, dim_station, limit).select("code", "day")
    numbered = days.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("day")))
    islands = numbered.withColumn("island", F.date_sub(F.col("day"), F.col("n")))
    return (islands.groupBy("code", "island")
                   .agg(F.min("day").alias("spell_start"), F.max("day").alias("spell_end"),
                        F.count(F.lit(1)).cast("int").alias("days"))
                   .drop("island"))


def level_quantiles_approx(fact: DataFrame, dim_station: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of observed level per station and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    one partial aggregation; rank error is at most ``n / accuracy``.
    """
    observed = select_series(fact, LEVEL).select("station_id", "measured_at", "value_cm")
    q = F.percentile_approx(F.col("value_cm").cast("double"), [0.5, 0.95], accuracy)
    sketched = (observed.groupBy("station_id", F.year(F.to_date("measured_at")).alias("year"))
                        .agg(q.alias("q")))
    return (sketched.join(dim_station.select("station_id", "code"), "station_id")
                    .select("code", "year", F.col("q")[0].alias("p50_cm"), F.col("q")[1].alias("p95_cm")))


def distinct_days_approx(fact: DataFrame, dim_station: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct station-days with observed levels, per river (HyperLogLog++)."""
    observed = select_series(fact, LEVEL).select("station_id", "measured_at")
    joined = observed.join(dim_station.select("station_id", "river"), "station_id")
    station_day = F.col("station_id") * 100000000 + F.year(F.to_date("measured_at")) * 10000 \
        + F.month(F.to_date("measured_at")) * 100 + F.dayofmonth(F.to_date("measured_at"))
    return joined.groupBy("river").agg(F.approx_count_distinct(station_day, rsd).alias("station_days"))
