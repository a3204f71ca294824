"""Source differences against reference SQL on the odd tables, and against plain sums."""

from __future__ import annotations

import os

import numpy as np

from oracle import assert_same_rows
from starledger.llm import source_divergence

SQL = os.path.join(os.path.dirname(source_divergence.__file__), "source_divergence.sql")


def test_same_as_sql(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    with open(SQL) as sql:
        assert assert_same_rows(source_divergence.source_divergence(docs), odd_dir, sql.read()) > 0


def test_small_segments_and_odd_rows(spark, monkeypatch, tmp_path):
    rows = [("xx", f"s{i % 4}", f"Ab é{i % 3} ab " + "ç" * (i % 5) + " x9Y", "t") for i in range(60)]
    rows += [("xx", None, None, "t"), (None, None, "alone", "t"), ("yy", "a", "rare", "t"), ("yy", "b", "", "t")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term string").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(source_divergence, "SEGMENT", 8)
    monkeypatch.setattr(source_divergence, "HELD", 2)
    found = source_divergence.source_divergence(docs)
    with open(SQL) as sql:
        text = sql.read().replace("from documents", f"from '{tmp_path}/documents.parquet/*.parquet'")
    assert assert_same_rows(found, str(tmp_path / "none"), text) > 20


def test_run_length_sums():
    draw = np.random.default_rng(1)
    shares, repeats = draw.integers(1, 10**9, (5, 4))[draw.integers(0, 5, 200)], draw.integers(1, 9, 200)
    for a, b, value in source_divergence.run_length_sums(shares, repeats):
        terms = zip(shares[:, a].tolist(), shares[:, b].tolist(), repeats.tolist())
        assert value == sum((p - q) ** 2 // (p + q) * n for p, q, n in terms)


def test_shares_of_huge_counts(spark):
    n, total, kept = 9 * 10**12, 8 * 10**13, 10**9
    row = spark.range(1).select(source_divergence.share(*[source_divergence.F.lit(x) for x in (n, total, kept)])).first()
    assert row[0] == 1 + 10**9 * (n + 2) // (total + 2 * kept)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.source_divergence(docs).count() == 0
