"""Time expressions: strict ISO instants, UTC date keys and calendar labels.

All of these assume the session time zone is UTC (see ``gaugeflow.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An ISO 8601 instant with a numeric offset or Z, as the observation service sends it.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def parse_instant(text: Column) -> Column:
    """UTC instant of an offset timestamp text; NULL for any other layout.

    The layout check rejects texts Spark would otherwise read leniently (a
    space for ``T``, no offset); the cast rejects impossible days and hours.
    """
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(ts)


def date_key(ts_or_date: Column) -> Column:
    """``YYYYMMDD`` integer key of the UTC date of an instant or date."""
    d = F.to_date(ts_or_date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_season(month: Column) -> Column:
    """Meteorological season of a month number: Dec-Feb winter, Mar-May spring, Jun-Aug summer, Sep-Nov autumn."""
    return (F.when(month.isin(12, 1, 2), F.lit("winter"))
             .when(month.isin(3, 4, 5), F.lit("spring"))
             .when(month.isin(6, 7, 8), F.lit("summer"))
             .when(month.isNotNull(), F.lit("autumn")))


def flood_season_year(d: Column) -> Column:
    """Flood season (November to March) of a date, labelled by the year it starts; NULL from April to October."""
    month = F.month(d)
    return (F.when(month >= 11, F.year(d))
             .when(month <= 3, F.year(d) - 1))


def iso_week_year(d: Column) -> Column:
    """ISO 8601 week-based year of a date (2023-01-01 belongs to 2022)."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number of a date."""
    return F.weekofyear(d)


def iso_weekday(d: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(d) + 1
