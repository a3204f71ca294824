"""Properties: the strict parser against an independent Python parser, dense numbering, partition-count independence."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.functions import parse_date_strict
from starledger.operators.numbering import number_rows
from starledger.plans import first_load


def python_strict(text):
    for pattern, order in ((r"(\d{1,2})-(\d{1,2})-(\d{4})", "dmy"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"),
                           (r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd")):
        m = re.fullmatch(pattern, text, flags=re.ASCII)
        if m:
            a, b, c = (int(x) for x in m.groups())
            y, mo, d = (c, b, a) if order == "dmy" else (a, b, c)
            try:
                return dt.date(y, mo, d)
            except ValueError:
                return None
    return None


digits = st.integers(0, 99).map(str)
padded = st.integers(0, 99).map(lambda v: f"{v:02d}")
years = st.integers(0, 9999).map(lambda v: f"{v:04d}")
separators = st.sampled_from(["-", "/", ".", " "])
date_like = st.one_of(
    st.builds(lambda d, s, m, t, y: f"{d}{s}{m}{t}{y}", st.one_of(digits, padded), separators,
              st.one_of(digits, padded), separators, years),
    st.builds(lambda y, s, m, t, d: f"{y}{s}{m}{t}{d}", years, separators, digits, separators, digits),
    st.builds(lambda core, pad: pad + core + pad, st.builds(lambda d, m, y: f"{d}-{m}-{y}", padded, padded, years),
              st.sampled_from(["", " ", "\t"])),
    st.text(max_size=12),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_like, min_size=1, max_size=40))
def test_strict_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_strict("t")).collect()]
    assert got == [python_strict(t) for t in texts]


def test_numbering_is_dense_and_sorted(spark):
    # Made-up keys with ties in the leading column and nulls.
    rows = [(i % 7 if i % 11 else None, f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(9)
    numbered = number_rows(df, [F.col("a").asc_nulls_first(), F.col("b").asc()], "n", start=101).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    by_number = sorted(numbered, key=lambda r: r["n"])
    assert [r["n"] for r in by_number] == list(range(101, 601))
    assert [(r["a"], r["b"]) for r in by_number] == ordered


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                (
                    Counter(map(tuple, first_load.dim_customers_table(spark, odd_dir).collect())),
                    Counter(map(tuple, first_load.top_revenue_view(spark, odd_dir).collect())),
                    Counter(map(tuple, first_load.monthly_revenue_report(spark, odd_dir).collect())),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


month_names = st.sampled_from(
    ["Jan", "feb", "MAR", "Apr", "May", "June", "July", "August", "Sept", "september", "Dec", "Foo", "December"]
)
lenient_like = st.one_of(
    st.builds(lambda m, y: f"{m}-{y:02d}", month_names, st.integers(0, 99)),
    st.builds(lambda m, y: f"{m} {y:04d}", month_names, st.integers(1, 9999)),
    st.builds(lambda d, m, y: f"{d} {m} {y:04d}", st.integers(0, 40), month_names, st.integers(1, 9999)),
    st.builds(lambda a, b, y: f"{a}/{b}/{y:04d}", st.integers(0, 40), st.integers(0, 40), st.integers(1, 9999)),
    st.builds(
        lambda y, mo, d, h, mi, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:00",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
        st.sampled_from([" ", "T"]),
    ),
    st.builds(lambda pad, core: pad + core + pad, st.sampled_from(["", " ", "\t"]), date_like),
    st.sampled_from(["", "nan", "NaN", "TBD", "20160413", "13.04.2016"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lenient_like, min_size=1, max_size=40))
def test_lenient_parser_matches_python(spark, texts):
    from python_parsers import lenient

    from starledger.functions import parse_date_lenient

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_lenient("t")).collect()]
    assert got == [lenient(t) for t in texts]
