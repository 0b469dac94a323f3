"""Report views: slices, orderings, filter values, grids and the report bundle.

These shape report rows for a dashboard.  Their inputs are report results
(bounded by stations and months), so numbering windows over a whole result
are acceptable here; grids are built by exploding a bounded axis rather than
by a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size limits of the bundle, in kilobytes: per list and for the whole document.
LIST_LIMIT_KB = 80
BUNDLE_LIMIT_KB = 100

SORTABLE = ("name", "river", "avg_cm", "max_cm", "threshold_cm")


def slice_rows(rows: DataFrame, river: str | None = None, station: str | None = None,
               offered: DataFrame | None = None) -> DataFrame:
    """Rows of the chosen river and station name; a station not on that river is ignored.

    ``offered`` (default: ``rows``) holds the name and river of the stations to choose from.  One that is
    offered but has no rows in this report gives none, not those of other stations.
    """
    kept = rows if river is None else rows.where(F.col("river") == river)
    if station is None:
        return kept
    choice = kept if offered is None else offered if river is None else offered.where(F.col("river") == river)
    has_station = not choice.where(F.col("name") == station).isEmpty()
    return kept.where(F.col("name") == station) if has_station else kept


def slice_report(summary: DataFrame, river: str | None = None, station: str | None = None) -> DataFrame:
    """Station summary rows of a report slice, without their presentation order."""
    return slice_rows(summary, river, station).select("name", "river", "code", "avg_cm", "max_cm", "threshold_cm")


def sort_summary(summary: DataFrame, column: str = "avg_cm", ascending: bool = False) -> DataFrame:
    """Rank stations by ``column`` (NULLs last either way), ties by code."""
    if column not in SORTABLE:
        raise ValueError(f"cannot sort the summary by {column!r}")
    key = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()
    ranked = summary.withColumn("rank", F.row_number().over(Window.orderBy(key, F.col("code").asc())))
    return ranked.select("code", F.col("rank").cast("int").alias("rank"))


def facet_values(dim_station: DataFrame, river: str | None = None) -> DataFrame:
    """Sorted distinct rivers, and station names within ``river`` (all stations when none)."""
    rivers = dim_station.where(F.col("river").isNotNull()).select(F.lit("river").alias("kind"),
                                                                 F.col("river").alias("value")).distinct()
    chosen = dim_station if river is None else dim_station.where(F.col("river") == river)
    names = chosen.where(F.col("name").isNotNull()).select(F.lit("station").alias("kind"),
                                                           F.col("name").alias("value")).distinct()
    both = rivers.unionByName(names)
    return both.withColumn("pos", F.row_number().over(Window.partitionBy("kind").orderBy("value")).cast("int"))


def grid(values: DataFrame, axis_rows: DataFrame, codes: DataFrame, axis: str, value: str,
         fill: Column | None = None) -> DataFrame:
    """Every (code, axis value) pair, with ``value`` where present and ``fill`` elsewhere.

    The axis (months or years) is bounded by the calendar, so it is collected
    as a short sorted list and exploded per code.  Callers pass report rows
    that are already materialized (checkpointed), since the axis, the codes
    and the values all read them.
    """
    points = [r[0] for r in axis_rows.select(axis).distinct().orderBy(axis).collect()]
    axis_type = axis_rows.schema[axis].dataType.simpleString()
    pairs = codes.select("code").distinct().select(
        "code", F.explode(F.array(*[F.lit(p).cast(axis_type) for p in points]).cast(f"array<{axis_type}>"))
        .alias(axis))
    joined = pairs.join(values.select("code", axis, value), ["code", axis], "left")
    filled = F.col(value) if fill is None else F.coalesce(F.col(value), fill)
    return joined.select("code", axis, filled.alias(value))


def wide(grid_rows: DataFrame, axis: str, value: str) -> DataFrame:
    """A long (code, axis, value) grid pivoted to one row per code and one column per axis value.

    The axis values are listed first (bounded by the calendar) so the pivot
    needs no extra pass to discover them.
    """
    points = [r[0] for r in grid_rows.select(axis).distinct().orderBy(axis).collect()]
    return grid_rows.groupBy("code").pivot(axis, points).agg(F.first(value))


def level_grid(monthly: DataFrame, river: str | None = None, station: str | None = None) -> DataFrame:
    """Station by month mean levels of a slice; months from the sliced rows, gaps NULL."""
    sliced = slice_rows(monthly, river, station)
    return grid(sliced, sliced, sliced, "month", "avg_cm")


def discharge_grid(monthly: DataFrame, river: str | None = None, station: str | None = None,
                   levels: DataFrame | None = None) -> DataFrame:
    """Station by month mean discharge of a slice; months from all rows, gaps NULL.

    The stations to choose from are those with level rows in ``levels``.
    """
    sliced = slice_rows(monthly, river, station, levels)
    return grid(sliced, monthly, sliced, "month", "avg_m3s")


def threshold_grid(days: DataFrame, river: str | None = None, station: str | None = None,
                   levels: DataFrame | None = None) -> DataFrame:
    """Station by year days above the limit of a slice; both axes from the sliced rows, gaps 0.

    The stations to choose from are those with level rows in ``levels``.
    """
    sliced = slice_rows(days, river, station, levels)
    return grid(sliced, sliced, sliced, "year", "days_above", F.lit(0).cast("bigint"))


def bundle_lines(lists: dict[str, DataFrame]) -> DataFrame:
    """Every report row as one JSON text (NULLs kept, dates as ISO text), tagged with its list."""
    out = None
    for name, df in lists.items():
        cols = [F.col(c).cast("double").alias(c) if dict(df.dtypes)[c].startswith("decimal") else F.col(c)
                for c in df.columns]
        lines = df.select(F.lit(name).alias("list"),
                          F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))
        out = lines if out is None else out.unionByName(lines)
    return out


def bundle_document(lines: DataFrame, built: str, lists: Sequence[str]) -> DataFrame:
    """The bundle as the lines of one JSON object, in order: the build date, then an array of rows per list.

    Brackets and commas are part of the lines, so part files written from this
    and joined in their order are the document; no task holds the whole of it.
    """
    place = F.array_position(F.array(*[F.lit(name) for name in lists]), F.col("list"))
    first = lines.groupBy("list").agg(F.min("json").alias("first"))
    rows = lines.join(first, "list").select(
        place.cast("int").alias("place"), F.lit(1).alias("part"), "json",
        F.concat(F.when(F.col("json") == F.col("first"), "").otherwise(","), "json").alias("value"))
    frame = [(0, 0, "", f'{{"generated":"{built}"'), (len(lists) + 1, 0, "", "}")]
    for at, name in enumerate(lists, 1):
        frame += [(at, 0, "", f',"{name}":['), (at, 2, "", "]")]
    frame = lines.sparkSession.createDataFrame(frame, "place int, part int, json string, value string")
    return rows.unionByName(frame).orderBy("place", "part", "json").select("value")


def bundle_sizes(lines: DataFrame, list_limit_kb: float = LIST_LIMIT_KB,
                 bundle_limit_kb: float = BUNDLE_LIMIT_KB) -> DataFrame:
    """Rows and kilobytes per list and in all, flagging lists and a bundle over their limits.

    A list's size counts its JSON texts plus one separator per row.
    """
    per_list = lines.groupBy("list").agg(F.count(F.lit(1)).alias("rows"),
                                         F.sum(F.length("json") + 1).alias("bytes"))
    per_list = per_list.withColumn("kb", F.col("bytes") / 1024.0).withColumn(
        "over_limit", F.col("kb") > list_limit_kb)
    total = per_list.agg(F.lit("ALL").alias("list"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    total = total.withColumn("kb", F.col("bytes") / 1024.0).withColumn("over_limit", F.col("kb") > bundle_limit_kb)
    return per_list.unionByName(total).select("list", F.col("rows").cast("bigint").alias("rows"),
                                              F.col("bytes").cast("bigint").alias("bytes"), "kb", "over_limit")


def station_breach_map(fact: DataFrame, dim_station: DataFrame, limit: str = "licht_verhoogd") -> DataFrame:
    """Map points: every station with its river, coordinates and all-time days above its limit.

    Days are 0 for a station that never went above, NULL where it has no limit.
    """
    from gaugeflow.operators.reports import days_over_limit

    days = days_over_limit(fact, dim_station, limit).groupBy("station_id").agg(F.count(F.lit(1)).alias("days"))
    stations = dim_station.select("station_id", "code", "name", "river", "lat", "lon", limit)
    joined = stations.join(days, "station_id", "left")
    above = F.when(F.col(limit).isNotNull(), F.coalesce(F.col("days"), F.lit(0))).cast("bigint")
    return joined.select("code", "name", "river", "lat", "lon", above.alias("days_above"))


def overview_kpis(fact: DataFrame, dim_station: DataFrame, limit: str = "licht_verhoogd") -> DataFrame:
    """One row of headline figures: the network summary plus the station with the most days above its limit."""
    from gaugeflow.operators.reports import days_over_limit, network_summary

    per_station = days_over_limit(fact, dim_station, limit).groupBy("code").agg(F.count(F.lit(1)).alias("days"))
    top = per_station.agg(F.min_by(F.struct("code", "days"), F.struct((-F.col("days")).alias("k"), "code"))
                          .alias("t")).first()["t"]
    code, days = (top["code"], top["days"]) if top is not None else (None, None)
    return network_summary(fact, dim_station).select(
        "*", F.lit(code).cast("string").alias("top_station"), F.lit(days).cast("bigint").alias("top_station_days"))


def daily_levels(fact: DataFrame, dim_station: DataFrame, limit: str = "licht_verhoogd") -> DataFrame:
    """Per station and UTC day: mean and highest observed level, the limit and whether the day went above it."""
    from gaugeflow.operators.reports import LEVEL, observed_days

    days = observed_days(fact, LEVEL)
    stations = dim_station.select("station_id", "code", F.col(limit).alias("limit_cm"))
    return days.join(stations, "station_id").select(
        "code", "day", F.try_divide(F.col("sum_value").cast("double"), F.col("readings")).alias("avg_cm"),
        F.col("max_value").alias("max_cm"), "limit_cm",
        F.when(F.col("limit_cm").isNotNull(), F.coalesce(F.col("max_value") > F.col("limit_cm"), F.lit(False)))
         .alias("above_limit"))


def station_freshness(fact: DataFrame, dim_station: DataFrame, stale_hours: float = 24.0) -> DataFrame:
    """Per station: its latest observed level time and value, and hours behind the network's latest reading.

    ``stale`` marks stations more than ``stale_hours`` behind, i.e. gauges
    that stopped reporting while others went on.
    """
    from gaugeflow.operators.reports import LEVEL, select_series

    latest = (select_series(fact, LEVEL)
              .groupBy("station_id")
              .agg(F.max("measured_at").alias("last_measured_at"),
                   F.max_by("value_cm", "measured_at").alias("last_value_cm"),
                   F.count(F.lit(1)).alias("rows")))
    stations = latest.join(dim_station.select("station_id", "code", "name", "river"), "station_id")
    newest = stations.agg(F.max("last_measured_at")).first()[0]
    behind = (F.lit(newest).cast("timestamp").cast("long") - F.col("last_measured_at").cast("long")) / 3600.0
    return stations.select("code", "name", "river", "last_measured_at", "last_value_cm", "rows",
                           behind.alias("hours_behind"), (behind > stale_hours).alias("stale"))
