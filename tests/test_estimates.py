"""Approximate statistics stay within their stated error bounds; the trend fit matches numpy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from starledger.operators import approximate
from starledger.plans.first_load import FirstLoad
from starledger.plans.inputs import RawInputs


def test_approx_quantiles_rank_error(spark, odd_dir):
    lines = RawInputs.from_folder(spark, odd_dir).order_lines
    got = {r["category"]: r for r in approximate.approx_amount_quantiles(lines).collect()}
    values = {}
    for r in lines.where(F.col("amount").isNotNull()).select("category", "amount").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got[cat][col]]
            assert positions and min(abs(p - exact_pos) for p in positions) <= max(0.01 * n, 1)


def test_heavy_hitters(spark, odd_dir):
    lines = RawInputs.from_folder(spark, odd_dir).order_lines
    total = lines.count()
    exact = {(r[0], r[1]): r[2] for r in lines.groupBy("category", "sub_category").count().collect()}
    got = {(r[0], r[1]): r[2] for r in approximate.approx_top_products(lines).collect()}
    for key, n in exact.items():
        if n >= 0.02 * total:
            assert key in got
        if n < 0.01 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total


def test_trend_forecast_matches_least_squares(spark, odd_dir):
    load = FirstLoad.from_folder(spark, odd_dir)
    got = {(r[0], r[1], r[2]): r[3] for r in approximate.revenue_trend_forecast(load.fact_orders, load.dim_products).collect()}
    rows = (
        load.fact_orders.join(load.dim_products, "product_id")
        .where(F.col("category").isNotNull() & F.col("amount").isNotNull())
        .select("category", "order_date", "amount")
        .collect()
    )
    series = {}
    for cat, d, amount in rows:
        t = (d.year - 2015) * 12 + d.month - 1
        y = series.setdefault(cat, np.zeros(48))
        if 0 <= t < 48:
            y[t] += float(amount)
    for cat, y in series.items():
        b, a = np.polyfit(np.arange(48), y, 1)
        for t, (yr, mo) in zip((48, 49, 50), ((2019, 1), (2019, 2), (2019, 3))):
            assert math.isclose(got[(cat, yr, mo)], a + b * t, rel_tol=1e-6, abs_tol=1e-6)
