"""Stored dimension members and earlier facts survive whatever the tracker says."""

from __future__ import annotations

import datetime as dt

import pytest

from starledger import schemas
from starledger.session import scratch_path
from starledger.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "stored-state"))


def members(spark):
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.DIM_PRODUCTS.fields)
    return spark.createDataFrame([(7, "Toys", "Kites", 1), (9, "Toys", "Balls", 5)], f"{names}, batch_id bigint")


def test_members_stay_visible_without_a_tracker(spark, warehouse):
    warehouse.seed(product_keys=members(spark))
    assert {r["product_id"] for r in warehouse.table("dim_products").collect()} == {7, 9}


def test_a_load_does_not_overwrite_adopted_members(spark, warehouse):
    warehouse.seed(product_keys=members(spark))
    new = spark.createDataFrame([(10, "Toys", "Dolls")], members(spark).drop("batch_id").schema)
    warehouse.write_batch("dim_products", new, 1)
    warehouse.commit(1, dt.datetime(2018, 1, 1))
    assert {r["product_id"] for r in warehouse.table("dim_products").collect()} == {7, 9, 10}


def test_a_rebuild_replaces_dates_only_once_committed(spark, warehouse):
    from starledger.operators import star

    warehouse.create_tables()
    headers = lambda day: spark.createDataFrame([(dt.date(2018, 1, day),)], "order_date date")
    warehouse.write_batch("dim_date", star.dim_date(headers(1)), 1)
    warehouse.commit(1, dt.datetime(2018, 1, 1))
    warehouse.write_batch("dim_date", star.dim_date(headers(2)), 2)
    days = lambda: sorted(r["date"].day for r in warehouse.table("dim_date").collect())
    assert days() == [1]
    # The rebuild stopped here; an ordinary load takes its number and keeps the history.
    warehouse.write_batch("dim_date", star.dim_date(headers(3)), 2)
    warehouse.commit(2, dt.datetime(2018, 1, 1))
    assert days() == [1, 3]
    warehouse.write_batch("dim_date", star.dim_date(headers(4)), 3)
    warehouse.commit(3, dt.datetime(2018, 1, 1), replaces_history=True)
    assert days() == [4]


def test_report_names_differ_between_warehouses(spark):
    names = {Warehouse(spark, f"/data/{team}/warehouse").catalog_name("revenue") for team in "ab"}
    assert len(names) == 2


def test_header_corrections_merge_into_the_stored_table(spark, tmp_path):
    """Made-up deliveries as CSV folders, named by URI: a correction wins, an older copy and a stopped merge change nothing."""
    from starledger.plans.feed_audits import current_order_headers_table

    def deliver(folder, *rows):
        (tmp_path / folder).mkdir()
        text = "Order ID,Order Date,CustomerName,State,City,landed_at\n" + "\n".join(rows) + "\n"
        (tmp_path / folder / "order_headers.csv").write_text(text)
        table = current_order_headers_table(spark, f"file://{tmp_path}/{folder}", f"file://{tmp_path}/store")
        return sorted((r.order_id, r.city) for r in table.collect())

    assert deliver("1", "A,01-04-2018,Al,S,Old,2018-04-02 00:00:00", "B,01-04-2018,Bo,S,B,2018-04-02 00:00:00") == [
        ("A", "Old"), ("B", "B"),
    ]
    (tmp_path / "store" / "reports" / "current_headers" / "version=2").mkdir()
    assert deliver("2", "A,01-04-2018,Al,S,New,2018-04-03 00:00:00") == [("A", "New"), ("B", "B")]
    assert deliver("3", "A,01-04-2018,Al,S,Older,2018-04-01 00:00:00", "C,01-04-2018,Cy,S,C,2018-04-01 00:00:00") == [
        ("A", "New"), ("B", "B"), ("C", "C"),
    ]
