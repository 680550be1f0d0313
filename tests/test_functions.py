"""Column functions: canonical codes, numbers, rounding, p-values and UTC dates."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardiolens.functions import (
    as_number, canonical_code, chi_square_upper_tail, f_upper_tail, round_half_even, utc_date, utc_month)


def test_canonical_examples(spark):
    cases = {"1": "1", "1.0": "1", " 1 ": "1", "1 ": "1", "1.5": "1.5", "?": None, "": None,
             "   ": None, "-1": "-1", "2.50": "2.5", "4.0": "4", "NA": "NA", "1,0": "1,0",
             "x": "x", " unknown ": "unknown", "007": "7", "-0": "0", "+3": "3", "0.50": "0.5",
             "10": "10", "100.000": "100", None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.c for r in df.select("s", canonical_code("s").alias("c")).collect()}
    assert got == cases


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.integers(-50, 50).map(str),
    st.decimals(-100, 100, places=3, allow_nan=False).map(str),
    st.sampled_from(["?", "", "NA", "x", "1,0", "unknown"])),
    min_size=1, max_size=20), st.sampled_from(["", " ", "  "]))
def test_canonical_laws(spark, values, pad):
    df = spark.createDataFrame([(v, f"{pad}{v}{pad}") for v in values], "a string, b string")
    once = df.select(canonical_code("a").alias("a"), canonical_code("b").alias("b"))
    twice = once.select("a", canonical_code("a").alias("aa"))
    for r in once.collect():
        assert r.a == r.b
    for r in twice.collect():
        assert r.a == r.aa


def test_integral_spellings_agree(spark):
    df = spark.createDataFrame([("1",), ("1.0",), (" 1",), ("1 ",), ("01.00",)], "s string")
    assert {r.c for r in df.select(canonical_code("s").alias("c")).collect()} == {"1"}


def test_as_number_never_fails(spark):
    df = spark.createDataFrame([("?",), (" 1.0 ",), ("NaN",), ("1e3",), ("-2",), (None,), ("1,0",)], "s string")
    got = [r.x for r in df.select(as_number("s").alias("x")).collect()]
    assert got == [None, 1.0, None, None, -2.0, None, None]


def test_pandas_rounding(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.015,)], "x double")
    got = [r.y for r in df.select(round_half_even(F.col("x"), 2).alias("y")).collect()]
    assert got == [0.12, 2.68, 1.01]


def test_chi_square_tail_matches_closed_form(spark):
    # For four degrees of freedom the upper tail is exp(-s/2) (1 + s/2).
    row = spark.range(1).select(
        chi_square_upper_tail(F.lit(26.696492), F.lit(4)).alias("p"),
        chi_square_upper_tail(F.lit(3.0), F.lit(0)).alias("p0")).first()
    assert math.isclose(row.p, math.exp(-26.696492 / 2) * (1 + 26.696492 / 2), rel_tol=1e-9)
    assert row.p0 == 1.0


def test_f_tail_matches_closed_form(spark):
    # With df1 = 4 the F upper tail is x^a (1 + a (1 - x)), a = df2 / 2, x = ssw / (ssw + ssb).
    ssb, ssw, dfw = 120.0, 3000.0, 200
    row = spark.range(1).select(f_upper_tail(F.lit(ssb), F.lit(ssw), F.lit(4), F.lit(dfw)).alias("p")).first()
    x, a = ssw / (ssw + ssb), dfw / 2
    assert math.isclose(row.p, x ** a * (1 + a * (1 - x)), rel_tol=1e-9)


def test_utc_calendar_is_session_independent(spark):
    ts = dt.datetime(2021, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date(F.col("ts")).alias("d"), utc_month(F.col("ts")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == dt.date(2021, 1, 31) and row.m == dt.date(2021, 1, 1)
