"""Catalogue jobs: recency flags, term search, station discovery and previews."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import catalogue as cat
from gaugeflow.operators.quality import catalogue_counts as count_entries
from gaugeflow.session import run_folder, use_utc
from gaugeflow.sources.config import read_series_catalogue
from gaugeflow.sources.files import download
from gaugeflow.sources.warehouse import read_table, save_version

#: Search terms used when a caller gives none: common parts of gauge names.
DEFAULT_TERMS = ("haven", "maas", "ijssel", "meetpunt", "kade")


def _catalogue(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "series_catalogue")


def flag_recent(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue entries flagged recent when last read in 2025 or 2026."""
    return cat.flag_recent(_catalogue(spark, base))


def search_catalogue(spark: SparkSession, base: str, terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """All catalogue entries matching any of the terms, all quantities."""
    catalogue = _catalogue(spark, base)
    return cat.search_catalogue(catalogue, cat.terms_frame(spark, list(terms)))


def find_stations(spark: SparkSession, base: str, terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """Level and discharge entries per term, ranked; writes unmatched terms and counts per quantity."""
    catalogue = _catalogue(spark, base)
    wanted = cat.terms_frame(spark, list(terms))
    folder = run_folder(spark, "find_stations")
    cat.terms_without_level_match(catalogue, wanted).write.mode("overwrite").parquet(
        os.path.join(folder, "terms_without_level_match"))
    count_entries(catalogue).write.mode("overwrite").parquet(os.path.join(folder, "catalogue_counts"))
    return cat.find_stations(catalogue, wanted)


def preview(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    """The first 30 catalogue rows in code order."""
    return cat.preview(_catalogue(spark, base), n)


def catalogue_counts(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows in total and for levels and discharge."""
    return count_entries(_catalogue(spark, base))


def station_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Live level gauges of the national catalogue that the network lacks, with the nearest station to each."""
    catalogue = _catalogue(spark, base)
    return cat.station_candidates(catalogue, read_table(spark, base, "catalogue_positions"), read_table(spark, base, "dim_station"))


def catalogue_refresh(spark: SparkSession, url: str, warehouse: str) -> DataFrame:
    """Download the series catalogue (CSV) and store it as the warehouse's new version; returns what changed.

    A failed download, or one without entries or a known column, leaves the stored catalogue as it is.
    """
    use_utc(spark)
    folder = run_folder(spark, "catalogue")
    download(spark, url, os.path.join(folder, "catalogue.csv"))
    latest = read_series_catalogue(spark, os.path.join(folder, "catalogue.csv"))
    if latest.isEmpty():
        raise ValueError(f"the catalogue at {url} has no entries")
    changes = os.path.join(folder, "changes")
    cat.catalogue_changes(read_table(spark, warehouse, "series_catalogue"), latest).write.parquet(changes)
    save_version(latest, warehouse, "series_catalogue")
    return spark.read.parquet(changes)


_TERMS_SQL = "(VALUES " + ", ".join(f"('{t}')" for t in DEFAULT_TERMS) + ") t(term)"
_HIT = ("(contains(lower(coalesce(c.NAAM, '')), lower(t.term)) OR "
        "contains(lower(coalesce(c.CODE, '')), lower(t.term)))")

#: Recency flags, restated for DuckDB.
FLAG_RECENT_SQL = """
SELECT CODE AS code, GROOTHEIDCODE AS grootheid, TIJDSTIP_LAATSTE_METING AS last_time,
       coalesce(substr(TIJDSTIP_LAATSTE_METING, 1, 4) IN ('2025', '2026'), false) AS recent
FROM series_catalogue
"""

#: Term search with unmatched terms, restated for DuckDB.
SEARCH_CATALOGUE_SQL = f"""
WITH h AS (SELECT t.term, c.CODE AS code, c.NAAM AS name, c.GROOTHEIDCODE AS grootheid
           FROM series_catalogue c JOIN {_TERMS_SQL} ON {_HIT})
SELECT * FROM h
UNION ALL
SELECT t.term, NULL, NULL, NULL FROM {_TERMS_SQL} WHERE t.term NOT IN (SELECT term FROM h)
"""

#: Ranked station search, restated for DuckDB.
FIND_STATIONS_SQL = f"""
WITH h AS (SELECT t.term, c.CODE AS code, c.NAAM AS name, c.GROOTHEIDCODE AS grootheid,
                  c.WAARDE_LAATSTE_METING AS last_value, c.TIJDSTIP_LAATSTE_METING AS last_time,
                  coalesce(substr(c.TIJDSTIP_LAATSTE_METING, 1, 4) IN ('2025', '2026'), false) AS recent
           FROM series_catalogue c JOIN {_TERMS_SQL} ON {_HIT} WHERE c.GROOTHEIDCODE IN ('WATHTE', 'Q'))
SELECT *, CAST(row_number() OVER (PARTITION BY term ORDER BY recent DESC, code COLLATE "C" NULLS LAST,
                                  grootheid COLLATE "C" NULLS LAST) AS INTEGER) AS rank
FROM h
"""

#: Catalogue preview, restated for DuckDB.
PREVIEW_SQL = """
SELECT CODE, NAAM, GROOTHEIDCODE, TIJDSTIP_LAATSTE_METING FROM series_catalogue
ORDER BY CODE COLLATE "C" NULLS LAST, GROOTHEIDCODE COLLATE "C" NULLS LAST, HOEDANIGHEIDCODE COLLATE "C" NULLS LAST,
         TIJDSTIP_LAATSTE_METING COLLATE "C" NULLS LAST
LIMIT 30
"""

#: Entry counts, restated for DuckDB.
CATALOGUE_COUNTS_SQL = """
SELECT 'ALL' AS grootheid, count(*) AS entries FROM series_catalogue
UNION ALL SELECT 'WATHTE', count(*) FILTER (WHERE GROOTHEIDCODE = 'WATHTE') FROM series_catalogue
UNION ALL SELECT 'Q', count(*) FILTER (WHERE GROOTHEIDCODE = 'Q') FROM series_catalogue
"""

#: Live gauges that the network lacks, restated for DuckDB by comparing all pairs.
STATION_CANDIDATES_SQL = """
WITH r AS (SELECT * FROM series_catalogue WHERE TIJDSTIP_LAATSTE_METING LIKE '2025%' OR TIJDSTIP_LAATSTE_METING LIKE '2026%'),
c AS (SELECT CODE AS code, max(TIJDSTIP_LAATSTE_METING) AS last_time,
             CODE IN (SELECT CODE FROM r WHERE GROOTHEIDCODE = 'Q') AS has_discharge
      FROM r WHERE GROOTHEIDCODE = 'WATHTE' AND CODE NOT IN (SELECT code FROM dim_station) GROUP BY ALL),
p AS (SELECT c.*, lat, lon FROM c LEFT JOIN catalogue_positions USING (code)),
d AS (SELECT p.code, s.code AS nearest_code,
             2 * 6371 * asin(sqrt(pow(sin(radians(s.lat - p.lat) / 2), 2)
                                  + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2))) AS km
      FROM p JOIN dim_station s ON s.lat IS NOT NULL AND s.lon IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY km, nearest_code) AS rank FROM d)
SELECT p.code, last_time, has_discharge, lat, lon, nearest_code, km AS distance_km
FROM p LEFT JOIN n ON n.code = p.code AND rank = 1
"""
