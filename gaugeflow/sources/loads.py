"""Tables that grow by whole loads.

A store is a folder of tables.  Each load writes its rows of every table to files of its own, which nobody reads
until the store's list of finished loads names the load.  A new list replaces the former one in a single step, so
after a stop at any point all tables are as before or as after the load, and nothing is ever rewritten.
A store has one writer at a time and any number of readers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.sources.files import file_names, read_text, write_text

#: Folder column that tells the loads of a table apart.
LOAD = "load"


def _lists(spark: SparkSession, store: str) -> list[str]:
    return [name for name in file_names(spark, os.path.join(store, "finished_loads")) if not name.startswith((".", "_"))]


def finished_loads(spark: SparkSession, store: str) -> list[str]:
    """Names of the loads whose rows count, in the order they finished."""
    lists = _lists(spark, store)
    return read_text(spark, os.path.join(store, "finished_loads", lists[-1])).split() if lists else []


def finish_load(spark: SparkSession, store: str, load: str, replaces: tuple[str, ...] = ()) -> None:
    """Make a load's rows count from now on, in place of those of the loads that it ``replaces``."""
    number = int(_lists(spark, store)[-1]) + 1 if _lists(spark, store) else 0
    loads = [name for name in finished_loads(spark, store) if name not in (load, *replaces)] + [load]
    if not write_text(spark, os.path.join(store, "finished_loads", f"{number:012d}"), "\n".join(loads)):
        raise RuntimeError(f"another load finished in {store} at the same time")


def write_load(df: DataFrame, store: str, table: str, load: str) -> None:
    """Write a load's rows of a table; a load that has not finished may write them again."""
    df.write.mode("overwrite").parquet(os.path.join(store, table, f"{LOAD}={load}"))


def read_loads(spark: SparkSession, store: str, table: str, schema: str | StructType) -> DataFrame:
    """A table's rows from all finished loads, with the name of their ``load``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = StructType([*schema.fields]).add(LOAD, "string")
    path = os.path.join(store, table)
    if not file_names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(LOAD).isin(finished_loads(spark, store)))
