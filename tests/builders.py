"""Small tables built inside tests, with the warehouse schemas."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

FACT_SCHEMA = ("station_id bigint, date_id int, measured_at timestamp, value_cm decimal(18,6), grootheid string, "
               "proces_type string, hoedanigheid string, quality_code smallint, status string, year int")
LIMITS = ("verlaagd", "normaal_min", "normaal_max", "licht_verhoogd", "verhoogd", "hoogwater", "extreem_hoogwater")
DIM_SCHEMA = ("station_id bigint, code string, name string, river string, region string, lat decimal(9,6), "
              "lon decimal(9,6), " + ", ".join(f"{c} decimal(8,1)" for c in LIMITS))
RAW_SCHEMA = ("station_code string, timestamp string, value_cm string, grootheid string, proces_type string, "
              "hoedanigheid string, quality_code string, status string, source_file string, line_no bigint")
RESPONSE_SCHEMA = ("request_id bigint, station_code string, grootheid string, period_begin string, "
                   "period_end string, fetched_at timestamp, http_status int, error string, body string")
UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM'."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


def fact_row(station_id, when, value, quantity="WATHTE", kind="meting", datum=None):
    t = ts(when)
    datum = datum or ("NVT" if quantity == "Q" else "NAP")
    v = None if value is None else Decimal(str(value))
    return (station_id, int(t.strftime("%Y%m%d")), t, v, quantity, kind, datum, 0, "Gecontroleerd", t.year)


def facts(spark, rows):
    return spark.createDataFrame([fact_row(*r) for r in rows], FACT_SCHEMA)


def stations(spark, rows):
    """Rows of (station_id, code, name, river, licht_verhoogd)."""
    full = []
    for sid, code, name, river, limit in rows:
        lim = None if limit is None else Decimal(str(limit))
        full.append((sid, code, name, river, "Regio", None, None, *[lim if c == "licht_verhoogd" else None
                                                                    for c in LIMITS]))
    return spark.createDataFrame(full, DIM_SCHEMA)


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def reading(when: str, value, quality="00", status="Gecontroleerd") -> dict:
    return {"Tijdstip": when, "Meetwaarde": {"Waarde_Numeriek": value},
            "WaarnemingMetadata": {"Kwaliteitswaardecode": quality, "Statuswaarde": status}}


def series(readings, kind="meting", datum="NAP", quantity="WATHTE", omit=()) -> dict:
    meta = {"ProcesType": kind, "Hoedanigheid": {"Code": datum}, "Grootheid": {"Code": quantity}}
    for key in omit:
        meta.pop(key)
    return {"AquoMetadata": meta, "MetingenLijst": readings}


def body(*series_list) -> str:
    return json.dumps({"Succesvol": True, "WaarnemingenLijst": list(series_list)})
