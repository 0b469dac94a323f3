"""Series and location catalogue operators: recency, search and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.places import nearest_places
from gaugeflow.operators.ranking import rank_within
from gaugeflow.operators.reports import DISCHARGE, LEVEL

#: Years whose last reading marks a catalogue entry as recent.
RECENT_YEARS = ("2025", "2026")


def recent_flag(last_time, years: tuple[str, ...] = RECENT_YEARS):
    """True when the last-reading text starts with one of ``years``; NULL reads as false."""
    return F.coalesce(F.substring(last_time, 1, 4).isin(*years), F.lit(False))


def flag_recent(catalogue: DataFrame, years: tuple[str, ...] = RECENT_YEARS) -> DataFrame:
    """Catalogue entries with a ``recent`` flag from their last-reading time."""
    return catalogue.select(F.col("CODE").alias("code"), F.col("GROOTHEIDCODE").alias("grootheid"),
                            F.col("TIJDSTIP_LAATSTE_METING").alias("last_time"),
                            recent_flag(F.col("TIJDSTIP_LAATSTE_METING"), years).alias("recent"))


def terms_frame(spark: SparkSession, terms: list[str]) -> DataFrame:
    """Search terms as a table (``term``, ``needle`` lower-cased)."""
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    return df.withColumn("needle", F.lower("term"))


def _matches(catalogue: DataFrame, terms: DataFrame) -> DataFrame:
    """Catalogue rows joined to every term they contain (name or code, case-insensitive)."""
    hay_name = F.coalesce(F.lower(F.col("NAAM")), F.lit(""))
    hay_code = F.coalesce(F.lower(F.col("CODE")), F.lit(""))
    cond = hay_name.contains(F.col("needle")) | hay_code.contains(F.col("needle"))
    return catalogue.join(terms, cond, "inner")


def search_catalogue(catalogue: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per term and matching catalogue row; a term matching nothing gives one row of NULLs.

    The terms are a small parameter table broadcast to the catalogue scan, so
    each catalogue row is tested against every term where it is read.
    """
    hits = _matches(catalogue, terms).select("term", F.col("CODE").alias("code"), F.col("NAAM").alias("name"),
                                             F.col("GROOTHEIDCODE").alias("grootheid"))
    unmatched = terms.join(hits.select("term").distinct(), "term", "left_anti").select(
        "term", *[F.lit(None).cast("string").alias(c) for c in ("code", "name", "grootheid")])
    return hits.unionByName(unmatched)


def find_stations(catalogue: DataFrame, terms: DataFrame,
                  quantities: tuple[str, ...] = ("WATHTE", "Q")) -> DataFrame:
    """Catalogue matches per term for the given quantities, ranked recent first, then by code and quantity."""
    wanted = catalogue.where(F.col("GROOTHEIDCODE").isin(*quantities))
    hits = _matches(wanted, terms).select(
        "term", F.col("CODE").alias("code"), F.col("NAAM").alias("name"), F.col("GROOTHEIDCODE").alias("grootheid"),
        F.col("WAARDE_LAATSTE_METING").alias("last_value"), F.col("TIJDSTIP_LAATSTE_METING").alias("last_time"),
        recent_flag(F.col("TIJDSTIP_LAATSTE_METING")).alias("recent"))
    return rank_within(hits, ["term"], [F.col("recent").desc(), F.col("code").asc_nulls_last(),
                                        F.col("grootheid").asc_nulls_last()])


def terms_without_level_match(catalogue: DataFrame, terms: DataFrame) -> DataFrame:
    """Terms that match no water-level entry."""
    levels = catalogue.where(F.col("GROOTHEIDCODE") == "WATHTE")
    return terms.join(_matches(levels, terms).select("term").distinct(), "term", "left_anti").select("term")


def preview(catalogue: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` catalogue rows by code, quantity, datum and last-reading time (NULLs last)."""
    order = [F.col(c).asc_nulls_last() for c in ("CODE", "GROOTHEIDCODE", "HOEDANIGHEIDCODE",
                                                   "TIJDSTIP_LAATSTE_METING")]
    return catalogue.orderBy(*order).limit(n).select("CODE", "NAAM", "GROOTHEIDCODE", "TIJDSTIP_LAATSTE_METING")


def catalogue_changes(before: DataFrame, now: DataFrame, silence_days: int = 30) -> DataFrame:
    """Series (code and quantity) that appeared, vanished or went silent between two versions of the catalogue.

    A series is silent if its last reading lies more than ``silence_days`` before the newest one of its version; it
    went silent if it wasn't before.  Unreadable times count as none.  Repeated entries change nothing.
    """
    def series(catalogue: DataFrame, version: str) -> DataFrame:
        last = F.try_to_timestamp("TIJDSTIP_LAATSTE_METING", F.lit("yyyy-MM-dd HH:mm:ss"))
        newest = catalogue.agg(F.max(last).alias("newest"))  # one row
        found = catalogue.groupBy("CODE", "GROOTHEIDCODE").agg(F.max("NAAM").alias(f"name_{version}"), F.max(last).alias(f"last_{version}"))
        heard = F.coalesce(F.col(f"last_{version}") >= F.col("newest") - F.make_dt_interval(F.lit(silence_days)), F.lit(False))
        return found.join(F.broadcast(newest)).select("*", heard.alias(f"heard_{version}")).drop("newest")

    change = (F.when(F.col("heard_before").isNull(), "appeared").when(F.col("heard_now").isNull(), "vanished")
              .when(F.col("heard_before") & ~F.col("heard_now"), "silent"))
    return (series(before, "before").join(series(now, "now"), ["CODE", "GROOTHEIDCODE"], "full")
            .select("CODE", "GROOTHEIDCODE", F.coalesce("name_now", "name_before").alias("NAAM"), change.alias("change"), "last_before", "last_now")
            .where(F.col("change").isNotNull()))


def station_candidates(catalogue: DataFrame, positions: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Level gauges of the catalogue that still report but are no station yet, with the nearest station to each.

    Codes are compared exactly.  A candidate without coordinates has no nearest station.
    """
    quantity = F.col("GROOTHEIDCODE")
    recent = catalogue.where(recent_flag(F.col("TIJDSTIP_LAATSTE_METING")) & quantity.isin(LEVEL, DISCHARGE))
    live = recent.groupBy(F.col("CODE").alias("code")).agg(
        F.max(F.when(quantity == LEVEL, F.col("TIJDSTIP_LAATSTE_METING"))).alias("last_time"),
        F.bool_or(quantity == DISCHARGE).alias("has_discharge")).where(F.col("last_time").isNotNull())
    lacking = (live.join(dim_station.select("code"), "code", "left_anti")
               .join(positions.select("code", "lat", "lon"), "code", "left").checkpoint())
    stations = dim_station.select("code", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    return lacking.join(nearest_places(lacking, stations), "code", "left")
