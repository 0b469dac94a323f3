"""Joins to dimensions; Spark broadcasts those whose measured size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_station(fact: DataFrame, dim_station: DataFrame,
                 columns: tuple[str, ...] = ("code", "name", "river", "region")) -> DataFrame:
    """Inner-join rows to the station dimension on ``station_id``, adding ``columns``."""
    dim = dim_station.select("station_id", *columns)
    return fact.join(dim, "station_id", "inner")
