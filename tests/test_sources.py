"""Configuration and catalogue readers, on files written here."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from gaugeflow.sources import config


def test_station_yaml_and_missing_key(spark, scratch):
    path = os.path.join(scratch, "stations.yaml")
    with open(path, "w") as f:
        f.write("stations:\n  - code: st.a\n    name: A\n    river: R\n  - code: st.b\n    name: B\n"
                "    river: R\n    region: Z\n    notes: long note\n")
    rows = config.read_stations(spark, path).collect()
    assert [(r.code, r.region) for r in rows] == [("st.a", None), ("st.b", "Z")]
    empty = os.path.join(scratch, "empty.yaml")
    with open(empty, "w") as f:
        f.write("other: 1\n")
    assert config.read_stations(spark, empty).count() == 0


def test_threshold_yaml_gives_null_for_a_missing_limit(spark, scratch):
    path = os.path.join(scratch, "thresholds.yaml")
    with open(path, "w") as f:
        f.write("st.a:\n  naam: A\n  verlaagd: -12.5\n  licht_verhoogd: 1100\n")
    row = config.read_thresholds(spark, path).first()
    assert row.verlaagd == Decimal("-12.5") and row.licht_verhoogd == Decimal("1100.0") and row.hoogwater is None


def test_catalogue_csv_and_location_json(spark, scratch):
    csv_path = os.path.join(scratch, "catalogue.csv")
    with open(csv_path, "w") as f:
        f.write("EXTRA,CODE,NAAM,GROOTHEIDCODE,COMPARTIMENTCODE,HOEDANIGHEIDCODE,WAARDE_LAATSTE_METING,"
                "TIJDSTIP_LAATSTE_METING\nx,st.a,A,WATHTE,OW,NAP,\"1,5\",2025-01-01 00:00:00\n")
    row = config.read_series_catalogue(spark, csv_path, renamed=True).first()
    assert (row.code, row.grootheid, row.last_value) == ("st.a", "WATHTE", "1,5")
    json_path = os.path.join(scratch, "locations.json")
    with open(json_path, "w") as f:
        json.dump({"LocatieLijst": [{"Code": "st.a", "Naam": "A", "Lat": 51.1, "Lon": 5.2},
                                    {"Code": "st.a", "Naam": "A", "Lat": 52.0}]}, f)
    locs = config.read_location_catalogue(spark, json_path).collect()
    assert [(r.pos, r.lon) for r in locs] == [(0, 5.2), (1, None)]
