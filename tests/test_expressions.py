"""Property tests of the hand-built expressions against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import mean_half_up, quality_code, reading_value
from gaugeflow.functions.times import ISO_INSTANT, date_key, parse_instant

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

totals = st.decimals(min_value=Decimal("-99999999.999999"), max_value=Decimal("99999999.999999"), places=6,
                     allow_nan=False, allow_infinity=False)


def exact_half_up(total: Decimal, n: int) -> float | None:
    if n == 0:
        return None
    q = Fraction(total) / n
    sign = -1 if q < 0 else 1
    tenths = (abs(q) * 10 + Fraction(1, 2)).__floor__()
    return float(Decimal(sign * tenths) / 10)


@SETTINGS
@given(st.lists(st.tuples(totals, st.integers(min_value=0, max_value=10 ** 9)), min_size=50, max_size=200))
def test_mean_rounds_like_exact_arithmetic(spark, cases):
    df = spark.createDataFrame([(t, n) for t, n in cases], "total decimal(38,6), n bigint")
    got = [r[0] for r in df.select(mean_half_up(F.col("total"), F.col("n"), 1)).collect()]
    assert got == [exact_half_up(t, n) for t, n in cases]


def test_mean_rounds_ties_away_from_zero(spark):
    cases = [(Decimal("0.25"), 1), (Decimal("-0.25"), 1), (Decimal("0.15"), 1), (Decimal("0.049999"), 1),
             (Decimal("1.000000"), 3), (Decimal("0.999999"), 20)]
    df = spark.createDataFrame(cases, "total decimal(38,6), n bigint")
    got = [r[0] for r in df.select(mean_half_up(F.col("total"), F.col("n"), 1)).collect()]
    assert got == [exact_half_up(t, n) for t, n in cases] == [0.3, -0.3, 0.2, 0.0, 0.3, 0.0]


def python_instant(text: str | None) -> dt.datetime | None:
    if text is None or not re.match(ISO_INSTANT, text):
        return None
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


stamps = st.builds(
    lambda y, mo, d, h, mi, s, frac, sep, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    st.integers(0, 61), st.sampled_from(["", ".000", ".5", ".123456"]), st.sampled_from(["T", " ", "t"]),
    st.sampled_from(["Z", "+01:00", "+02:00", "-05:30", "", "+0100", "+01:00x", "z"]))


@SETTINGS
@given(st.lists(st.one_of(stamps, st.text(max_size=12), st.none()), min_size=50, max_size=200))
def test_instants_parse_strictly(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_instant(F.col("t")).alias("ts"), date_key(parse_instant(F.col("t"))).alias("k")).collect()
    for text, row in zip(texts, rows):
        want = python_instant(text)
        got = None if row.ts is None else row.ts
        if want is None:
            assert got is None, text
        else:
            assert got is not None, text
            assert row.k == int(want.strftime("%Y%m%d")), text


@SETTINGS
@given(st.lists(st.one_of(st.decimals(min_value=-2000, max_value=2_000_000, places=3, allow_nan=False).map(str),
                          st.sampled_from(["NaN", "", "abc", "999999", "999999999", "999998.9", "-45"]), st.none()),
                min_size=50, max_size=200))
def test_values_null_exactly_the_sentinels(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(reading_value(F.col("v"))).collect()]
    for text, value in zip(texts, got):
        try:
            number = Decimal(text)
            ok = number.is_finite() and number < 999999
        except Exception:
            ok = False
        if ok:
            assert value == number.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP), text
        else:
            assert value is None, text


def test_quality_codes(spark):
    df = spark.createDataFrame([(t,) for t in ["00", "0", "0.0", "25", "99", None, "x", ""]], "q string")
    assert [r[0] for r in df.select(quality_code(F.col("q"))).collect()] == [0, 0, 0, 25, 99, None, None, None]
