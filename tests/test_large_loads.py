"""What keeps large loads small: each feed is shuffled once, and amounts are counted once per ranking."""

from __future__ import annotations

from collections import Counter

from starledger.operators import staging, star
from starledger.plans import loads
from starledger.plans.inputs import RawInputs
from starledger.session import scratch_path


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_loaded_products_are_those_of_loaded_lines(spark):
    """Made-up orders: products on many lines, on one line only, and on lines of other orders only."""
    headers = spark.range(4000).selectExpr("concat('SO-', id) AS order_id")
    lines = spark.range(8000).selectExpr(
        "if(id % 50 = 0, null, concat('SO-', id)) AS order_id",
        "CASE WHEN id = 77 THEN 'Rare' WHEN id = 7777 THEN 'Other' WHEN id % 3 = 0 THEN null ELSE 'Food' END AS category",
        "CAST(id % 5 AS STRING) AS sub_category",
    )
    expected = Counter(map(tuple, star.batch_lines(lines, headers).select(*star.PRODUCT_KEY).distinct().collect()))
    assert Counter(map(tuple, star.loaded_products(lines, headers).collect())) == expected
    known = spark.createDataFrame([("Rare", "2")], "category string, sub_category string")
    found = set(map(tuple, star.loaded_products(lines, headers, known).collect()))
    assert found - {("Rare", "2")} == set(expected) - {("Rare", "2")}


def test_a_load_matches_lines_with_headers_once(spark, sf_small):
    raw = RawInputs.from_folder(spark, sf_small)
    wh = loads.seeded_warehouse(spark, raw, "one-match")
    fact = loads.BatchCandidate(raw.order_headers, raw.order_lines, raw.sales_targets, wh).fact_orders
    assert "LeftSemi" not in _plan(fact)


def test_ranking_counts_amounts_once_and_splits_common_ones(spark):
    """Made-up staged lines, most of them of one amount."""
    path = scratch_path(spark, "staged")
    spark.range(15000).selectExpr(
        "DATE '2018-01-01' AS order_date", "concat('SO-', lpad(id * 7919 % 15000, 9, '0')) AS order_id",
        "CAST(if(id % 5 = 0, id % 400 + 1, 9.5) AS DECIMAL(10,2)) AS amount",
    ).write.parquet(path)
    staged = spark.read.parquet(path)
    ranked = spark.sql(staging.RANKING_VIEW_SQL.format(table=f"parquet.`{path}`"))
    expected = sorted((-r.amount, r.order_id) for r in staged.collect())
    got = sorted((r.revenue_rank, -r.amount) for r in ranked.collect())
    assert got == [(rank, amount) for rank, (amount, _) in enumerate(expected, 1)]
    assert "ReusedExchange" in _plan(ranked)
