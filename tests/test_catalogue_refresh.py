"""Downloading a new version of the series catalogue, from made-up files."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError

from gaugeflow.plans.catalogue import catalogue_refresh
from gaugeflow.sources.warehouse import read_table, save_version

HEADER = "CODE,NAAM,GROOTHEIDCODE,COMPARTIMENTCODE,HOEDANIGHEIDCODE,WAARDE_LAATSTE_METING,TIJDSTIP_LAATSTE_METING,EENHEIDCODE,OPMERKING"


def page(folder: str, name: str, rows: list[tuple[str, str, str]], header: str = HEADER) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write("\n".join([header, *(f'{code},"Naam, {code}",{quantity},OW,NAP,1,{last},cm,' for code, quantity, last in rows)]))
    return f"file:{path}"


def test_changes_between_versions(spark, scratch):
    store = os.path.join(scratch, "warehouse")
    empty = ", ".join(f"{column} string" for column in HEADER.split(","))
    save_version(spark.createDataFrame([], empty), store, "series_catalogue")
    first = page(scratch, "1.csv", [("a", "WATHTE", "2025-01-01 00:00:00"), ("a", "Q", "2025-01-01 00:00:00"), ("b", "WATHTE", "2024-12-30 00:00:00"),
                                    ("b", "WATHTE", "2020-01-01 00:00:00"), ("c", "WATHTE", "2020-01-01 00:00:00"), ("d", "WATHTE", "")])
    found = lambda url: sorted((r.CODE, r.GROOTHEIDCODE, r.change) for r in catalogue_refresh(spark, url, store).collect())
    assert found(first) == [(code, quantity, "appeared") for code, quantity in
                            (("a", "Q"), ("a", "WATHTE"), ("b", "WATHTE"), ("c", "WATHTE"), ("d", "WATHTE"))]
    second = page(scratch, "2.csv", [("a", "WATHTE", "2025-06-01 00:00:00"), ("b", "WATHTE", "2024-12-30 00:00:00"),
                                     ("c", "WATHTE", "2020-01-01 00:00:00"), ("d", "WATHTE", ""), ("E", "WATHTE", "2025-06-01 00:00:00")])
    assert found(second) == [("E", "WATHTE", "appeared"), ("a", "Q", "vanished"), ("b", "WATHTE", "silent")]
    assert found(second) == []
    for bad in (f"file:{scratch}/missing.csv", page(scratch, "empty.csv", [])):
        with pytest.raises((Py4JJavaError, ValueError)):
            catalogue_refresh(spark, bad, store)
    assert {r.CODE for r in read_table(spark, store, "series_catalogue").collect()} == {"a", "b", "c", "d", "E"}
