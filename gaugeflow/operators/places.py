"""Finding the nearest place on the globe without comparing all pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def _on_sphere(rows: DataFrame) -> DataFrame:
    """Adds the point of ``lat, lon`` on a sphere of radius 1."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _distance_km():
    """Great-circle distance between ``lat, lon`` and ``place_lat, place_lon``."""
    lat, place_lat = F.radians("lat"), F.radians("place_lat")
    half = (F.pow(F.sin((place_lat - lat) / 2), 2)
            + F.cos(lat) * F.cos(place_lat) * F.pow(F.sin(F.radians(F.col("place_lon") - F.col("lon")) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest of ``places`` for each of ``points`` (both ``code, lat, lon``): ``code, nearest_code, distance_km``.

    Equal distances go to the least code.  Codes of ``points`` are distinct; rows without coordinates take no part, and
    without any place there is no result.  Space is cut into cubes about as wide as places lie apart.  A point meets the
    places in its own cube and the ones around it, which settles all that have a place within a cube's width.  The rest
    goes on with cubes four times as wide.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    places = _on_sphere(places.where(located).groupBy("lat", "lon").agg(F.min("code").alias("place"))).withColumnsRenamed(
        {"lat": "place_lat", "lon": "place_lon"}).checkpoint()
    count, *widths = places.agg(F.count(F.lit(1)), *[F.max(axis) - F.min(axis) for axis in AXES]).first()
    left = _on_sphere(points.where(located).select("code", "lat", "lon"))
    size = max(max(widths) / math.sqrt(count), 1e-6) if count else 2.0
    settled = []
    while True:
        cell = {axis: F.floor(F.col(axis) / size) for axis in AXES}
        asked = left.select("code", "lat", "lon", *[cell[axis].alias(f"{axis}_cell") for axis in AXES])
        for axis in AXES:
            asked = asked.withColumn(f"{axis}_cell", F.explode(F.sequence(F.col(f"{axis}_cell") - 1, F.col(f"{axis}_cell") + 1)))
        held = places.select("place", "place_lat", "place_lon", *[cell[axis].alias(f"{axis}_cell") for axis in AXES])
        best = (asked.join(held, [f"{axis}_cell" for axis in AXES])
                .groupBy("code").agg(F.min(F.struct(_distance_km().alias("km"), "place")).alias("best")))
        everywhere = size >= 2  # the cubes around any point then hold the whole sphere
        straight = 2 * F.sin(F.col("best.km") / (2 * EARTH_RADIUS_KM))
        step = left.join(best, "code", "left").withColumn(
            "near", F.lit(everywhere) | F.coalesce(straight < size * (1 - 1e-9), F.lit(False))).checkpoint()
        settled.append(step.where("near AND best IS NOT NULL").select(
            "code", F.col("best.place").alias("nearest_code"), F.col("best.km").alias("distance_km")))
        left = step.where("NOT near").drop("best", "near")
        if left.isEmpty():
            break
        size *= 4
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found
