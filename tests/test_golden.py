"""The golden edge fixture: a first load and two incremental loads, read from CSV files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starledger import schemas
from starledger.operators import quality, staging, star
from starledger.plans.first_load import FirstLoad
from starledger.plans.loads import BatchCandidate, run_batch
from starledger.sources.feeds import SchemaMismatch, read_csv
from starledger.sources.warehouse import Warehouse

FIXTURES = os.path.join(os.path.dirname(__file__), "fixtures")
D = dt.date


@pytest.fixture(scope="module")
def feeds(spark):
    headers = read_csv(spark, os.path.join(FIXTURES, "List_of_Orders.csv"), schemas.ORDER_HEADERS)
    lines = read_csv(spark, os.path.join(FIXTURES, "Order Details.csv"), schemas.ORDER_LINES)
    targets = read_csv(spark, os.path.join(FIXTURES, "Sales target.csv"), schemas.SALES_TARGETS)
    return headers, lines, targets


@pytest.fixture(scope="module")
def load(feeds):
    headers, lines, _ = feeds
    return FirstLoad.from_raw(headers, lines)


def test_dimensions(load):
    customers = sorted(tuple(r) for r in load.dim_customers.collect())
    assert customers == [
        (1, None, "North", "Alton"),
        (2, "Asha", "North", "Alton"),
        (3, "Asha", "South", "Brook"),
        (4, "Ben", "South", "Brook"),
        (5, "Cy", "East", "Cove"),
    ]
    products = sorted(tuple(r) for r in load.dim_products.collect())
    assert products == [
        (1, "Clothing", "Shirts"),
        (2, "Electronics", "Phones"),
        (3, "Furniture", "Chairs"),
        (4, "Furniture", "Tables"),
    ]
    dates = sorted(r["date"] for r in load.dim_date.collect())
    assert dates == [D(2018, 4, 1), D(2018, 4, 2), D(2018, 5, 3), D(2018, 6, 15), D(2018, 7, 20)]


def test_fact_and_staging(load):
    fact = load.fact_orders.collect()
    assert len(fact) == 7
    assert all(r["customer_id"] is not None and r["product_id"] is not None for r in fact)
    stg = sorted((r["order_id"], r["amount"]) for r in load.stg_fact_orders.collect())
    assert stg == [("B-1", Decimal("100.00")), ("B-2", Decimal("10.00")), ("B-4", Decimal("100.00")), ("B-5", Decimal("75.50"))]
    ranked = sorted(tuple(r) for r in staging.top_revenue(load.stg_fact_orders).collect())
    assert sorted(ranked, key=lambda r: r[2]) == [
        (D(2018, 4, 1), Decimal("100.00"), 1),
        (D(2018, 5, 3), Decimal("100.00"), 2),
        (D(2018, 6, 15), Decimal("75.50"), 3),
        (D(2018, 4, 2), Decimal("10.00"), 4),
    ]


def test_quality_gate_passes_with_warning(load):
    rows = {r["check_name"]: r for r in quality.quality_gate(load.fact_orders, load.dim_customers, load.dim_products).collect()}
    assert rows["null_measures"]["observed"] == 0
    assert rows["null_products"]["observed"] == 0
    assert rows["orphan_products"]["observed"] == 0
    assert rows["null_customers"]["observed"] == 1
    assert rows["duplicate_rate"]["observed"] == pytest.approx(2 / 7)
    assert not rows["duplicate_rate"]["passed"]
    assert all(r["gate_passed"] for r in rows.values())


def test_target_months(feeds):
    headers, _, targets = feeds
    year = star.modal_order_year(headers)
    assert year == 2018
    hist = sorted((r["month"], r["year"]) for r in star.fact_sales_targets(targets, year).collect())
    assert hist == [(6, 2018), (18, 2018), (2018, 2018)]
    cal = sorted((r["month"], r["year"]) for r in star.fact_sales_targets_calendar(targets, year).collect())
    assert cal == [(4, 2018), (5, 2018), (6, 2018)]


def test_incremental_loads(spark, feeds, tmp_path):
    headers, lines, targets = feeds
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    first = run_batch(BatchCandidate(headers, lines, targets, wh))
    assert first["fact_orders"] == 7 and first["load_tracker"] == 1
    assert wh.tracker().first()["last_load_date"] == dt.datetime(2018, 7, 20)

    # Three more orders, one Clothing/Shirts line each.
    more_headers = spark.createDataFrame(
        [
            ("B-10", "21-07-2018", "Ben", "South", "Brook", dt.datetime(2018, 7, 23)),
            ("B-11", "22-07-2018", "Abe", "East", "Cove", dt.datetime(2018, 7, 23)),
            ("B-12", "20-07-2018", "Cy", "East", "Cove", dt.datetime(2018, 7, 23)),
        ],
        schemas.ORDER_HEADERS,
    )
    more_lines = spark.createDataFrame(
        [(o, Decimal("10.00"), Decimal("1.00"), 1, "Clothing", "Shirts", dt.datetime(2018, 7, 23)) for o in ("B-10", "B-11", "B-12")],
        schemas.ORDER_LINES,
    )
    all_headers, all_lines = headers.unionByName(more_headers), lines.unionByName(more_lines)
    second = run_batch(BatchCandidate(all_headers, all_lines, targets, wh))
    assert second["fact_orders"] == 2 and second["dim_customers"] == 1 and second["dim_products"] == 0
    assert wh.tracker().agg(F.max("last_load_date")).first()[0] == dt.datetime(2018, 7, 22)
    customers = {tuple(r[1:4]): r[0] for r in wh.table("dim_customers").collect()}
    assert customers[("Abe", "East", "Cove")] == 6
    facts = {r["order_id"]: (r["customer_id"], r["product_id"]) for r in wh.table("fact_orders").collect()}
    assert facts["B-10"] == (4, 1) and facts["B-11"] == (6, 1) and "B-12" not in facts

    third = run_batch(BatchCandidate(all_headers, all_lines, targets, wh))
    assert all(v == 0 for v in third.values())
    assert wh.tracker().count() == 2


def test_missing_column_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("Order ID,CustomerName\nB-1,Asha\n")
    with pytest.raises(SchemaMismatch):
        read_csv(spark, str(path), schemas.ORDER_HEADERS)


def test_mistyped_parquet_column_fails(spark, tmp_path):
    from starledger.sources.feeds import read_parquet

    path = str(tmp_path / "lines.parquet")
    spark.createDataFrame([("B-1", "10.00")], "order_id string, amount string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, path, schemas.ORDER_LINES)


def test_daily_run_on_named_csv_files(spark, tmp_path):
    from starledger.plans.inputs import RawInputs
    from starledger.plans.loads import daily_run

    raw = RawInputs.from_paths(
        spark,
        order_headers=os.path.join(FIXTURES, "List_of_Orders.csv"),
        order_lines=os.path.join(FIXTURES, "Order Details.csv"),
        sales_targets=os.path.join(FIXTURES, "Sales target.csv"),
    )
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    rows = {r["table_name"]: (r["rows_committed"], r["gate_passed"]) for r in daily_run(raw, wh).collect()}
    assert rows["fact_orders"] == (7, True) and rows["load_tracker"] == (1, True)
    assert wh.table("fact_orders").count() == 7
    monthly = spark.read.parquet(wh.report_path("monthly_revenue_view")).count()
    assert monthly == 4
    again = {r["table_name"]: r["rows_committed"] for r in daily_run(raw, wh).collect()}
    assert set(again.values()) == {0}


def test_padded_header_names_are_matched(spark, tmp_path):
    from starledger.sources.feeds import read_parquet

    path = str(tmp_path / "headers.parquet")
    # Made-up header record with padded column names.
    spark.createDataFrame(
        [("B-1", "01-04-2018", "Asha", "North", "Alton", dt.datetime(2018, 4, 1, 9))],
        "` order_id ` string, `order_date\t` string, ` customer_name` string, state string, city string, landed_at timestamp_ntz",
    ).write.parquet(path)
    df = read_parquet(spark, path, schemas.ORDER_HEADERS)
    assert df.columns == [f.name for f in schemas.ORDER_HEADERS.fields]
    assert df.first()["order_id"] == "B-1"
