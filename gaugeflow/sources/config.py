"""Readers for hand-edited configuration and downloaded catalogues.

The station list and threshold map are small YAML files edited by hand; they
are parsed on the driver (their size is bounded by the number of stations)
and become DataFrames with declared schemas.  The catalogues are downloads
read by Spark directly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATION_LIST_SCHEMA = "code string, name string, river string, region string, notes string"
LIMIT_COLUMNS = ("verlaagd", "normaal_min", "normaal_max", "licht_verhoogd", "verhoogd", "hoogwater",
                 "extreem_hoogwater")
THRESHOLD_SCHEMA = "code string, naam string, " + ", ".join(f"{c} decimal(8,1)" for c in LIMIT_COLUMNS)

#: Catalogue CSV columns used, and their names here.
CATALOGUE_COLUMNS = {
    "CODE": "code", "NAAM": "name", "GROOTHEIDCODE": "grootheid", "COMPARTIMENTCODE": "compartment",
    "HOEDANIGHEIDCODE": "datum", "WAARDE_LAATSTE_METING": "last_value", "TIJDSTIP_LAATSTE_METING": "last_time",
}

LOCATION_SCHEMA = T.StructType([T.StructField("LocatieLijst", T.ArrayType(T.StructType([
    T.StructField("Code", T.StringType()), T.StructField("Naam", T.StringType()),
    T.StructField("Lat", T.DoubleType()), T.StructField("Lon", T.DoubleType())])))])


def _yaml(path: str):
    import yaml

    with open(path, encoding="utf-8") as f:
        return yaml.safe_load(f) or {}


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The station list (``stations:`` entries); a file without that key gives no rows."""
    entries = _yaml(path).get("stations") or []
    rows = [tuple(None if e.get(k) is None else str(e.get(k)) for k in ("code", "name", "river", "region", "notes"))
            for e in entries]
    return spark.createDataFrame(rows, STATION_LIST_SCHEMA)


def read_thresholds(spark: SparkSession, path: str) -> DataFrame:
    """The threshold map (code to name and seven limits) as one row per code; a missing limit is NULL."""
    doc = _yaml(path)
    mapping = doc.get("thresholds", doc) if isinstance(doc, dict) else {}
    rows = []
    for code, entry in mapping.items():
        entry = entry or {}
        limits = [None if entry.get(c) is None else Decimal(str(entry[c])) for c in LIMIT_COLUMNS]
        rows.append((str(code), entry.get("naam") or entry.get("name"), *limits))
    return spark.createDataFrame(rows, THRESHOLD_SCHEMA)


def read_series_catalogue(spark: SparkSession, path: str, renamed: bool = False) -> DataFrame:
    """The series catalogue CSV, selected by header name (the download may carry more columns)."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = [F.col(c).alias(CATALOGUE_COLUMNS[c] if renamed else c) for c in CATALOGUE_COLUMNS]
    return raw.select(*cols)


def read_location_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Location catalogue entries in document order: ``pos``, code, name, lat, lon."""
    doc = spark.read.option("multiLine", True).schema(LOCATION_SCHEMA).json(path)
    return doc.select(F.posexplode("LocatieLijst").alias("pos", "e")).select(
        F.col("pos").cast("bigint").alias("pos"), F.col("e.Code").alias("code"), F.col("e.Naam").alias("name"),
        F.col("e.Lat").alias("lat"), F.col("e.Lon").alias("lon"))
