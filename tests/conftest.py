"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from gaugeflow.session import build_session

TABLES = ("readings_raw", "fact_readings", "dim_station", "station_list", "station_limits", "alarm_levels",
          "series_catalogue", "locations", "api_responses", "forecast_runs", "gauge_readings",
          "river_gauges", "catalogue_positions")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "gaugeflow-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="gaugeflow-test-ckpt-"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no table copy with odd rows available")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gaugeflow-test-")
