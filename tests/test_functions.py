"""Column functions: date parsers, blank handling, month labels, name normalisation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starledger.functions import (
    calendar_month_start,
    first_number,
    normalize_blanks,
    normalize_name,
    parse_date_lenient,
    parse_date_strict,
)

D = dt.date

# (text, strict, lenient)
DATE_CASES = [
    ("01-04-2018", D(2018, 4, 1), D(2018, 4, 1)),
    ("1-4-2018", D(2018, 4, 1), D(2018, 4, 1)),
    ("2/4/2018", D(2018, 4, 2), D(2018, 4, 2)),
    ("02/04/2016", D(2016, 4, 2), D(2016, 4, 2)),
    ("2018-5-3", D(2018, 5, 3), D(2018, 5, 3)),
    ("04/13/2018", None, D(2018, 4, 13)),
    ("13 Apr 2018", None, D(2018, 4, 13)),
    ("Apr-18", None, D(2018, 4, 1)),
    ("APR-18", None, D(2018, 4, 1)),
    ("April-18", None, D(2018, 4, 1)),
    ("Apr 2018", None, D(2018, 4, 1)),
    ("Apr-68", None, D(2068, 4, 1)),
    ("Apr-69", None, D(1969, 4, 1)),
    (" 01-04-2018", None, D(2018, 4, 1)),
    ("01-04-2018\t", None, D(2018, 4, 1)),
    (" 01-04-2018", None, D(2018, 4, 1)),
    ("2018-04-01 00:00:00", None, D(2018, 4, 1)),
    ("31-02-2018", None, None),
    ("00-00-0000", None, None),
    ("nan", None, None),
    ("", None, None),
    (None, None, None),
    ("20160413", None, None),
    ("13.04.2016", None, None),
    ("TBD", None, None),
    ("01-04-20181", None, None),
    ("15-12-2081", D(2081, 12, 15), D(2081, 12, 15)),
]


def test_strict_and_lenient_parsers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATE_CASES], "t string")
    got = {
        r["t"]: (r["s"], r["l"])
        for r in df.select("t", parse_date_strict("t").alias("s"), parse_date_lenient("t").alias("l")).collect()
    }
    for text, strict, lenient in DATE_CASES:
        assert got[text] == (strict, lenient), text


def test_normalize_blanks_is_idempotent_except_empty(spark):
    values = [None, "", "nan", "NaN", "  x ", "\tx\t", "　y ", "   ", "a b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select("v", normalize_blanks("v").alias("c")).collect()
    got = {r["v"]: r["c"] for r in once}
    assert got[None] is None and got[""] is None and got["nan"] is None
    assert got["NaN"] == "NaN"
    assert got["  x "] == "x" and got["\tx\t"] == "x" and got["　y "] == "y"
    assert got["   "] == "" and got["a b"] == "a b"
    twice = df.select(normalize_blanks(normalize_blanks("v")).alias("c2"), normalize_blanks("v").alias("c1"))
    for r in twice.collect():
        assert r["c2"] == (None if r["c1"] == "" else r["c1"])


@pytest.mark.parametrize(
    "label,number,year,month",
    [
        ("Apr-16", 16, 2016, 4),
        ("APRIL-16", 16, 2016, 4),
        ("April-16", 16, 2016, 4),
        (" Dec-18", 18, 2018, 12),
        ("2016-04", 2016, 2016, 4),
        ("04/2016", 4, 2016, 4),
        ("Apr 2016", 2016, 2016, 4),
        ("Mar-95", 95, 1995, 3),
        ("Q2", 2, None, None),
        ("TBD", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ],
)
def test_month_labels(spark, label, number, year, month):
    df = spark.createDataFrame([(label,)], "m string")
    start = calendar_month_start("m")
    r = df.select(first_number("m").alias("n"), F.year(start).alias("y"), F.month(start).alias("mo")).first()
    assert (r["n"], r["y"], r["mo"]) == (number, year, month)


def test_normalize_name_folds_case_space_and_accents(spark):
    # Made-up buyer names for the test: composed and decomposed accents, case, padding.
    names = ["José Díaz", "José Díaz", "  JOSÉ DÍAZ ", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["k"] for r in df.select(normalize_name("n").alias("k")).collect()]
    assert got[0] == got[1] == got[2] == "josé díaz"
    assert got[3] is None


def test_order_dates_may_arrive_as_text_dates_or_timestamps(spark):
    from starledger.operators.star import typed_headers

    day = dt.date(2018, 4, 2)
    given = {"string": "02/04/2018", "date": day, "timestamp": dt.datetime(2018, 4, 2, 23, 59), "timestamp_ntz": dt.datetime(2018, 4, 2, 23, 59)}
    for kind, value in given.items():
        headers = spark.createDataFrame([(value,), (None,)], f"order_date {kind}")
        assert [r.order_date for r in typed_headers(headers).collect()] == [day, None], kind
