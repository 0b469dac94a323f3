"""Column expressions shared by the operators (all JVM-side built-ins)."""

from gaugeflow.functions.numbers import mean_half_up, quality_code, reading_value, round_half_up
from gaugeflow.functions.times import (
    calendar_season,
    date_key,
    flood_season_year,
    iso_week,
    iso_week_year,
    iso_weekday,
    parse_instant,
    utc_date,
)

__all__ = [
    "calendar_season", "date_key", "flood_season_year", "iso_week", "iso_week_year",
    "iso_weekday", "mean_half_up", "parse_instant", "quality_code", "reading_value",
    "round_half_up", "utc_date",
]
