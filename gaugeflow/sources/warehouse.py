"""The warehouse: one Parquet table per name under a base folder.

Fact tables are partitioned by ``grootheid`` and ``year`` when this library
writes them, so report filters on quantity and year prune whole folders.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables of the warehouse and the landing zone, by name.
TABLE_NAMES = (
    "readings_raw",
    "fact_readings",
    "dim_station",
    "station_list",
    "station_limits",
    "alarm_levels",
    "series_catalogue",
    "locations",
    "api_responses",
    "forecast_runs",
)

#: Folder column that tells the versions of a small table apart.
VERSION = "table_version"


def table_path(base: str, name: str) -> str:
    """Location of a table: ``{base}/{name}.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one warehouse table, the latest version if it has versions."""
    table = spark.read.parquet(table_path(base, name))
    if VERSION not in table.columns:
        return table
    latest = table.agg(F.max(VERSION)).first()[0]
    return table.where(F.col(VERSION) == latest).drop(VERSION)


def write_fact_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write fact rows partitioned by quantity and UTC year, in time order.

    Rows of one quantity and year meet in few, evenly sized files: Spark splits
    large groups and joins small ones.  The order lets a later load skip what
    lies outside its own period.
    """
    (df.hint("rebalance", "grootheid", "year").sortWithinPartitions("grootheid", "year", "measured_at")
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("grootheid", "year")
       .parquet(path))


def save_version(df: DataFrame, base: str, name: str) -> None:
    """Add a new version of a small table, which ``read_table`` returns from then on.

    Parquet has no UPDATE, so a changed dimension is written whole beside its
    earlier versions, which stay intact.
    """
    df.write.parquet(os.path.join(table_path(base, name), f"{VERSION}={time.time_ns()}"))


def with_lineage(fact: DataFrame) -> DataFrame:
    """Fact rows with their landed file and line, NULL for rows loaded before these were kept."""
    for name, dtype in (("ingest_file", "string"), ("ingest_line", "bigint")):
        if name not in fact.columns:
            fact = fact.withColumn(name, F.lit(None).cast(dtype))
    return fact


#: Bucket columns of the fact table: the leading part of its key.  Including
#: the time spreads a station that holds many readings over all buckets.
FACT_BUCKET_COLUMNS = ("station_id", "measured_at")


def save_bucketed_facts(df: DataFrame, name: str, path: str, buckets: int, mode: str = "overwrite") -> None:
    """Write fact rows as a catalog table partitioned by quantity and year and bucketed on station and time.

    Rows are first hash-partitioned exactly as the buckets are, so each task
    writes one file per bucket and partition.  Joins and groupings on the
    fact key (the load's anti-join, kind and quantity pairings) then read the
    table bucket by bucket without shuffling it.  Rows loaded before lineage
    was kept get NULL ``ingest_file`` and ``ingest_line``.
    """
    (with_lineage(df).repartition(buckets, *FACT_BUCKET_COLUMNS)
       .write.mode(mode).option("path", path)
       .partitionBy("grootheid", "year")
       .bucketBy(buckets, *FACT_BUCKET_COLUMNS).sortBy(*FACT_BUCKET_COLUMNS)
       .saveAsTable(name))
