"""The dashboard's JSON document is whole and valid once its part files are joined."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from collections import Counter

import pytest

from gaugeflow.plans.views import build_bundle
from gaugeflow.sources.warehouse import read_table
from tests.builders import facts


@pytest.mark.parametrize("empty", [False, True])
def test_parts_join_to_one_document(spark, odd, scratch, empty):
    fact = facts(spark, [(1, "2024-01-01 00:00", 5)]).limit(0) if empty else read_table(spark, odd, "fact_readings")
    lines, _ = build_bundle(spark, fact, read_table(spark, odd, "dim_station"), scratch, dt.date(2024, 5, 1))
    parts = sorted(glob.glob(os.path.join(scratch, "bundle_json", "part-*")))
    document = json.loads("".join(open(part, encoding="utf-8").read() for part in parts))
    assert document.pop("generated") == "2024-05-01"
    assert list(document) == ["summary", "water_levels", "discharge", "threshold_days", "station_summary"]
    found = Counter((name, json.dumps(row)) for name, rows in document.items() for row in rows)
    assert found == Counter((r["list"], json.dumps(json.loads(r["json"]))) for r in lines.where("list <> 'generated'").collect())
