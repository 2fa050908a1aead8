"""Text-to-type conversions on hand-made odd values.

Every value below is made up for the test, including the deliberately broken
timestamps, numbers and flag words.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.functions.parsing import parse_flag, parse_instant, parse_number, parse_whole_number

INSTANTS = [
    ("2026-03-11T23:30:00-07:00", dt.datetime(2026, 3, 12, 6, 30)),
    ("2026-03-11T02:00:00.123456+00:00", dt.datetime(2026, 3, 11, 2, 0, 0, 123456)),
    ("2026-03-11T02:00:00Z", dt.datetime(2026, 3, 11, 2, 0)),
    ("2026-03-11T10:00:00.5+05:30", dt.datetime(2026, 3, 11, 4, 30, 0, 500000)),
    ("2026-02-30T10:00:00+00:00", None),
    ("03/04/2026 10:00", None),
    ("soon", None),
    ("", None),
    (" 2026-03-11T02:00:00Z", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", INSTANTS)
def test_parse_instant(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(parse_instant("s").alias("t")).first()
    assert row.t == expected


NUMBERS = [("34.99", 34.99), (" 34.99 ", 34.99), ("n/a", None), ("", None), ("1e3", 1000.0), ("NaN", None),
           ("12d", None), ("-3", -3.0), ("4.0", 4.0), ("★★★★", None), ("five", None), (None, None)]


@pytest.mark.parametrize("text,expected", NUMBERS)
def test_parse_number(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(parse_number("s").alias("n")).first()
    assert row.n == expected


WHOLE = [("12.7", 12), ("-3", -3), ("-3.9", -3), ("120", 120), ("3000000000", None), ("2147483647.5", 2147483647),
         ("-2147483648.9", -2147483648), ("x", None), ("", None)]


@pytest.mark.parametrize("text,expected", WHOLE)
def test_parse_whole_number(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(parse_whole_number("s").alias("n")).first()
    assert row.n == expected


FLAGS = [("true", True), (" TRUE ", True), ("yes", True), ("Y", True), ("1", True), ("t", True),
         ("false", False), ("no", False), ("N", False), ("0", False), ("f", False),
         ("maybe", None), ("", None), ("2", None), (None, None)]


@pytest.mark.parametrize("text,expected", FLAGS)
def test_parse_flag(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(parse_flag("s").alias("b")).first()
    assert row.b == expected


def test_parsers_never_fail_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        df = spark.createDataFrame([("9" * 40,), ("-",), ("1e999",)], "s string")
        out = df.select(parse_whole_number("s"), parse_number("s"), parse_instant("s"), parse_flag("s"))
        assert out.count() == 3
        assert df.select(F.count(parse_whole_number("s"))).first()[0] == 0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
