"""The warehouse reports: monthly rollups, threshold days, summaries.

Every report starts from the observed series of one quantity.  Means,
maxima and counts group the readings straight to the report's grain
(``observed_totals``); day counts go through one row per station and UTC day
(``daily_rollup``: sum, count, rows, maximum).  Both use map-side partial
aggregation, so a station that holds a large share of all readings costs no
more than any other, and joins to stations happen on reduced rows.  Given a
shared station-day rollup (``days``), every report reads that instead of
the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import mean_half_up, round_half_up
from gaugeflow.functions.times import utc_date
LEVEL = "WATHTE"
DISCHARGE = "Q"
OBSERVED = "meting"
FORECAST = "verwachting"


def select_series(fact: DataFrame, quantity: str = LEVEL, kind: str = OBSERVED) -> DataFrame:
    """Fact rows of one quantity and series kind; both filters reach the Parquet scan."""
    return fact.where((F.col("proces_type") == kind) & (F.col("grootheid") == quantity))


def daily_rollup(fact: DataFrame, day: Column | None = None,
                 keys: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """One row per ``keys`` and UTC day: rows, readings, sum_value, max_value.

    ``day`` defaults to the UTC date of ``measured_at``.  ``rows`` counts NULL
    values, ``readings`` does not; the sum and maximum ignore NULLs.
    """
    day_col = day if day is not None else utc_date(F.col("measured_at"))
    return (fact.groupBy(*keys, day_col.alias("day"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count("value_cm").alias("readings"),
                     F.sum("value_cm").alias("sum_value"),
                     F.max("value_cm").alias("max_value")))


def station_day_rollup(fact: DataFrame) -> DataFrame:
    """Per station, quantity, kind and date key: rows, readings, sum and max of values.

    This is the shared intermediate of the reports; write it partitioned by
    year (``plans.reports.write_station_days``) and every report reads
    station-days instead of readings.
    """
    return (fact.groupBy("station_id", "grootheid", "proces_type", "date_id")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count("value_cm").alias("readings"),
                     F.sum("value_cm").cast("decimal(28,6)").alias("sum_value"),
                     F.max("value_cm").alias("max_value")))


def _station_columns(dim_station: DataFrame, *extra: str) -> DataFrame:
    return dim_station.select("station_id", "code", "name", "river", *extra)


def observed_days(fact: DataFrame | None, quantity: str, days: DataFrame | None = None) -> DataFrame:
    """Station-days of an observed quantity: ``days`` when given (a shared rollup), else rolled up from ``fact``."""
    if days is not None:
        return days
    return daily_rollup(select_series(fact, quantity))


def observed_totals(fact: DataFrame | None, quantity: str, keys: list[Column],
                    days: DataFrame | None = None, stations: DataFrame | None = None) -> DataFrame:
    """Per ``keys``: rows, readings, total and peak value, first and last day of an observed quantity.

    ``keys`` are expressions over ``station_id``, ``day`` and, when
    ``stations`` is given, its columns (joined by broadcast before grouping).
    Without a shared station-day rollup (``days``) the readings are grouped
    straight to ``keys``: one partial aggregation and one shuffle.  With it,
    the station-days are summed instead, so the readings are not read again.
    """
    if days is not None:
        src = days
        aggs = [F.sum("rows").alias("rows"), F.sum("readings").alias("readings"),
                F.sum("sum_value").alias("total"), F.max("max_value").alias("peak")]
    else:
        src = select_series(fact, quantity).withColumn("day", utc_date(F.col("measured_at")))
        aggs = [F.count(F.lit(1)).alias("rows"), F.count("value_cm").alias("readings"),
                F.sum("value_cm").alias("total"), F.max("value_cm").alias("peak")]
    if stations is not None:
        src = src.join(stations, "station_id")
    return src.groupBy(*keys).agg(*aggs, F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def monthly_statistics(fact: DataFrame | None, dim_station: DataFrame, quantity: str,
                       avg_name: str, max_name: str, days: DataFrame | None = None) -> DataFrame:
    """Monthly exact mean and maximum of an observed quantity per station, to 1 decimal."""
    months = observed_totals(fact, quantity, [F.col("station_id"), F.date_format("day", "yyyy-MM").alias("month")],
                             days)
    return (months.join(_station_columns(dim_station), "station_id")
                  .select("month", "name", "river", "code",
                          mean_half_up(F.col("total"), F.col("readings"), 1).alias(avg_name),
                          round_half_up(F.col("peak"), 1).alias(max_name)))


def monthly_levels(fact: DataFrame | None, dim_station: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Monthly mean and maximum observed water level (cm) per station."""
    return monthly_statistics(fact, dim_station, LEVEL, "avg_cm", "max_cm", days)


def monthly_discharge(fact: DataFrame | None, dim_station: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Monthly mean and maximum observed discharge (m3/s) per station."""
    return monthly_statistics(fact, dim_station, DISCHARGE, "avg_m3s", "max_m3s", days)


def days_over_limit(fact: DataFrame | None, dim_station: DataFrame,
                    limit: str = "licht_verhoogd", days: DataFrame | None = None) -> DataFrame:
    """Station-days whose observed level went strictly above the station's limit.

    A day qualifies when its maximum exceeds the limit, which is the same as
    some reading exceeding it.  Stations with a NULL limit give no rows.
    """
    days = observed_days(fact, LEVEL, days)
    stations = _station_columns(dim_station, F.col(limit).alias("limit_value"))
    return (days.join(stations, "station_id")
                .where(F.col("max_value") > F.col("limit_value"))
                .select("station_id", "code", "name", "river", "day"))


def threshold_days(fact: DataFrame | None, dim_station: DataFrame,
                   limit: str = "licht_verhoogd", days: DataFrame | None = None) -> DataFrame:
    """Per station and UTC year, distinct days with an observed level strictly above the limit."""
    return (days_over_limit(fact, dim_station, limit, days)
            .groupBy("name", "river", "code", F.year("day").alias("year"))
            .agg(F.count(F.lit(1)).alias("days_above")))


def network_summary(fact: DataFrame | None, dim_station: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """One row: stations, rivers, observed level rows and first and last UTC date.

    Readings are first reduced per station, so the distinct counts run over
    stations, not readings.
    """
    per_station = observed_totals(fact, LEVEL, [F.col("station_id")], days)
    joined = per_station.join(dim_station.select("station_id", "river"), "station_id")
    return joined.agg(
        F.count_distinct("station_id").alias("total_stations"),
        F.count_distinct("river").alias("total_rivers"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_measurements"),
        F.min("first_day").alias("data_from"),
        F.max("last_day").alias("data_to"))


def station_statistics(fact: DataFrame | None, days: DataFrame | None = None) -> DataFrame:
    """Per station over all time: total, readings and peak of observed levels."""
    return observed_totals(fact, LEVEL, [F.col("station_id")], days)


def station_summary(fact: DataFrame | None, dim_station: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per station: mean and maximum observed level (1 decimal) and its slightly-raised limit.

    ``order_no`` numbers stations by river, then name (NULLs last), then code.
    The numbering window spans all stations, which is bounded by the dimension.
    """
    stats = station_statistics(fact, days)
    dim = _station_columns(dim_station, F.col("licht_verhoogd").alias("threshold_cm"))
    rows = (stats.join(dim, "station_id")
                 .select("name", "river", "code",
                         mean_half_up(F.col("total"), F.col("readings"), 1).alias("avg_cm"),
                         round_half_up(F.col("peak"), 1).alias("max_cm"),
                         "threshold_cm"))
    order = Window.orderBy(F.col("river").asc_nulls_last(), F.col("name").asc_nulls_last(),
                           F.col("code").asc_nulls_last())
    return rows.withColumn("order_no", F.row_number().over(order))
