"""Retry safety and incremental properties of warehouse loads."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starledger.operators import star
from starledger.plans import loads
from starledger.plans.first_load import FirstLoad
from starledger.plans.inputs import RawInputs
from starledger.sources.warehouse import Warehouse


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_initial_load_matches_first_load(spark, sf_small):
    counts = _counts(loads.initial_load_job(spark, sf_small))
    first = FirstLoad.from_folder(spark, sf_small)
    assert counts["dim_customers"] == first.dim_customers.count()
    assert counts["dim_products"] == first.dim_products.count()
    assert counts["dim_date"] == first.dim_date.count()
    assert counts["fact_orders"] == first.fact_orders.count()
    assert counts["fact_sales_targets"] == RawInputs.from_folder(spark, sf_small).sales_targets.count()
    assert counts["load_tracker"] == 1


def test_rerun_writes_nothing(spark, sf_small):
    assert set(_counts(loads.rerun_is_noop_job(spark, sf_small)).values()) == {0}


def test_resume_after_stop_equals_one_run(spark, sf_small):
    once = _counts(loads.etl_batch_job(spark, sf_small))
    for stop_after in (1, 3, 5):
        resumed = _counts(loads.resume_after_failure_job(spark, sf_small, stop_after=stop_after))
        assert resumed == once


def test_two_loads_split_by_date_equal_one_load(spark, sf_small, tmp_path):
    raw = RawInputs.from_folder(spark, sf_small)
    one = Warehouse(spark, str(tmp_path / "one"))
    one.create_tables()
    loads.run_batch(loads.BatchCandidate(raw.order_headers, raw.order_lines, raw.sales_targets, one))

    two = Warehouse(spark, str(tmp_path / "two"))
    two.create_tables()
    cut = dt.date(2016, 12, 31)
    parsed = star.typed_headers(raw.order_headers)
    early = parsed.where(F.col("order_date") <= F.lit(cut)).select(
        "order_id", F.col("order_date_text").alias("order_date"), *star.CUSTOMER_KEY, "landed_at"
    )
    loads.run_batch(loads.BatchCandidate(early, raw.order_lines, raw.sales_targets, two))
    loads.run_batch(loads.BatchCandidate(raw.order_headers, raw.order_lines, raw.sales_targets, two))

    def natural_fact(wh):
        c = wh.table("dim_customers")
        p = wh.table("dim_products")
        f = wh.table("fact_orders")
        joined = f.join(c.drop("batch_id"), "customer_id").join(p.drop("batch_id"), "product_id")
        return Counter(
            tuple(r)
            for r in joined.select(
                "order_id", "order_date", *star.CUSTOMER_KEY, *star.PRODUCT_KEY, "quantity", "amount", "profit"
            ).collect()
        )

    assert natural_fact(one) == natural_fact(two)
    ids_one = {tuple(r[1:]): r[0] for r in one.table("dim_customers").select("customer_id", *star.CUSTOMER_KEY).collect()}
    ids_two = {tuple(r[1:]): r[0] for r in two.table("dim_customers").select("customer_id", *star.CUSTOMER_KEY).collect()}
    assert set(ids_one) == set(ids_two)
    assert len(set(ids_two.values())) == len(ids_two)


def test_stopped_load_is_invisible(spark, sf_small, tmp_path):
    raw = RawInputs.from_folder(spark, sf_small)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.seed(raw.load_tracker, raw.customer_keys, raw.product_keys)
    before = Counter(tuple(r) for r in wh.table("dim_customers").collect())

    def stop(table, _rows):
        if table == "fact_orders":
            raise loads.SimulatedStop(table)

    with pytest.raises(loads.SimulatedStop):
        loads.run_batch(loads.BatchCandidate(raw.order_headers, raw.order_lines, raw.sales_targets, wh), stop)
    assert Counter(tuple(r) for r in wh.table("dim_customers").collect()) == before
    assert wh.table("fact_orders").count() == 0


def test_upsert_keeps_stored_ids(spark, sf_small):
    raw = RawInputs.from_folder(spark, sf_small)
    stored = {r["customer_id"]: tuple(r[1:4]) for r in raw.customer_keys.collect()}
    merged = loads.upsert_customer_dim_job(spark, sf_small).collect()
    ids = [r["customer_id"] for r in merged]
    assert len(ids) == len(set(ids))
    for r in merged:
        if r["customer_id"] in stored:
            assert tuple(r[1:4]) == stored[r["customer_id"]]
        else:
            assert r["customer_id"] > max(stored) and r["batch_id"] == 5
    keys = [tuple(r[1:4]) for r in merged]
    assert len(keys) == len(set(keys))


def test_daily_run_gates_before_commit(spark, sf_small):
    rows = loads.daily_run_job(spark, sf_small).collect()
    verdicts = {r["gate_passed"] for r in rows}
    assert len(verdicts) == 1
    if not verdicts.pop():
        assert all(r["rows_committed"] == 0 for r in rows)


def test_snapshot_is_kept_until_refreshed(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = wh.create_snapshot("s", spark.range(3))
    again = wh.create_snapshot("s", spark.range(10))
    assert first.count() == again.count() == 3
    assert wh.replace_report("s", spark.range(10), "refreshed").count() == 10
    assert wh.table_comment("s") == "refreshed"
