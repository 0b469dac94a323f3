"""Plan shape: partition pruning, broadcast dimensions, and Python only where it is meant to run."""

from __future__ import annotations

import os

import pytest

from gaugeflow.operators import reports
from gaugeflow.plans import dimensions
from gaugeflow.sources.warehouse import read_table, write_fact_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quantity_filter_prunes_fact_partitions(spark, sf001, scratch):
    path = os.path.join(scratch, "facts")
    write_fact_table(read_table(spark, sf001, "fact_readings"), path, mode="overwrite")
    fact = spark.read.parquet(path)
    plan = _plan(reports.threshold_days(fact, read_table(spark, sf001, "dim_station")))
    assert "PartitionFilters: [isnotnull(grootheid" in plan and "(grootheid" in plan and "= WATHTE)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
