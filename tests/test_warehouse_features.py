"""Jobs on small made-up feeds, with the expected rows written out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from starledger import schemas
from starledger.operators import purchases, quality
from starledger.plans import backfill, loads, publishing, quarantine, transform
from starledger.plans.first_load import orders_from_csv
from starledger.plans.inputs import RawInputs
from starledger.sources.warehouse import Warehouse
from starledger.streaming import feeds

DAY = lambda text, hour=12: dt.datetime.fromisoformat(text) + dt.timedelta(hours=hour)
MONEY = lambda *values: [None if v is None else Decimal(v) for v in values]


def header(order_id, date, name="Ann", landed="2018-01-01", state="S", city="C"):
    return order_id, date, name, state, city, DAY(landed)


def line(order_id, amount, quantity=1, category="Toys", sub="Kites", landed="2018-01-01", profit="1.00"):
    return order_id, *MONEY(amount, profit), quantity, category, sub, DAY(landed)


def inputs(spark, folder, headers=(), lines=(), targets=(), tracker=(), products=()) -> RawInputs:
    tables = {
        "order_headers": (headers, schemas.ORDER_HEADERS),
        "order_lines": (lines, schemas.ORDER_LINES),
        "sales_targets": (targets, schemas.SALES_TARGETS),
        "load_tracker": (tracker, schemas.LOAD_TRACKER),
        "customer_keys": ((), schemas.CUSTOMER_KEYS),
        "product_keys": (products, schemas.PRODUCT_KEYS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return RawInputs.from_folder(spark, str(folder))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_faulty_lines_are_set_aside_and_the_rest_is_committed(spark, tmp_path):
    lines = [line("a", "5.00"), line("a", None), line("a", "6.00", category=None), line("a", "7.00", sub=""), line("b", "8.00")]
    lines += [line("a", "9.00", None, category=None), line("a", "1.00", category="Bikes", profit=None)]
    raw = inputs(
        spark, tmp_path / "raw",
        headers=[header("a", "05-01-2018"), header("b", "05-01-2017")],
        lines=lines,
        tracker=[(4, DAY("2017-12-31", 0))],
        products=[(70, "Toys", "Kites", 1), (60, "Toys", "Kites", 2)],
    )
    wh = loads.seeded_warehouse(spark, raw, "test-quarantine")
    found = quarantine.load_with_quarantine(raw, wh)
    by_amount = {(r.amount, r.category, r.profit): (r.customer_id, r.product_id, r.reason) for r in found.collect()}
    assert by_amount == {
        (Decimal("5.00"), "Toys", 1): (1, 60, None),
        (Decimal("7.00"), "Toys", 1): (1, 71, None),  # an empty sub-category is a value, and Bikes got no number
        (None, "Toys", 1): (None, None, "null_measure"),
        (Decimal("9.00"), None, 1): (None, None, "null_measure"),
        (Decimal("1.00"), "Bikes", None): (None, None, "null_measure"),
        (Decimal("6.00"), None, 1): (None, None, "null_product"),
    }
    assert wh.last_committed_batch() == 5 and wh.table("fact_orders").count() == 2


def test_a_critical_failure_raises_and_commits_nothing(spark, tmp_path):
    raw = inputs(spark, tmp_path / "raw", [header("a", "05-01-2018")], [line("a", "5.00"), line("a", None)])
    wh = loads.seeded_warehouse(spark, raw, "test-gate")
    with pytest.raises(quality.QualityGateFailed, match="null_measures"):
        quarantine.commit_checked(loads.BatchCandidate(raw.order_headers, raw.order_lines, raw.sales_targets, wh))
    assert wh.last_committed_batch() == 0
    assert all(wh.table(t).count() == 0 for t in ("fact_orders", "dim_customers", "dim_products"))


def test_transform_returns_five_linked_frames(spark, tmp_path):
    raw = inputs(
        spark, tmp_path / "raw",
        headers=[header("a", "05-01-2018"), header("b", "?", None), header(None, "5 Jan 2018", "Bob"), header("a", "05-01-2018")],
        lines=[line("a", "5.00"), line("b", "6.00", category=None), line("z", "7.00", sub="Balls"), line(None, "8.00")],
        targets=[("Apr-16", "Toys", Decimal("9.00"))],
    )
    frames = transform.star_frames(raw)
    assert rows(frames.dim_customers) == [(1, None, "S", "C"), (2, "Ann", "S", "C"), (3, "Bob", "S", "C")]
    assert rows(frames.dim_products) == [(1, None, "Kites"), (2, "Toys", "Balls"), (3, "Toys", "Kites")]
    assert rows(frames.dim_date) == [(dt.date(2018, 1, 5), 2018, 1)]
    assert rows(frames.fact_sales_targets) == [(16, 2018, "Toys", Decimal("9.00"))]
    ids = [(r.order_id, r.customer_id, r.product_id, r.category) for r in frames.order_lines().collect()]
    assert sorted(ids) == [("a", 2, 3, "Toys"), ("a", 2, 3, "Toys"), ("b", 1, 1, None)]
    empty = transform.star_frames(inputs(spark, tmp_path / "none", lines=[line("a", "5.00")], targets=[("1", "Toys", None)]))
    assert {name: df.count() for name, df in empty.tables().items()} == dict.fromkeys(frames.tables(), 0)


def test_ranking_view_follows_its_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    staged = lambda values: spark.createDataFrame(
        [(key, dt.date(2018, 1, 1), Decimal(amount)) for key, amount in values], "order_id string, order_date date, amount decimal(10,2)"
    )
    wh.replace_report("stg_fact_orders", staged([("SO-000000002", "5.00"), ("SO-000000001", "5.00"), ("x", "99999999.99"), ("", "0.01")]))
    view = loads.publish_ranking(wh)
    read = lambda: [(r.revenue_rank, str(r.amount)) for r in spark.table(view).orderBy("revenue_rank").collect()]
    assert read() == [(1, "99999999.99"), (2, "5.00"), (3, "5.00"), (4, "0.01")]
    wh.replace_report("stg_fact_orders", staged([("b", "100.00"), ("a", "100000.00"), ("c", "99.99")]))
    assert read() == [(1, "100000.00"), (2, "100.00"), (3, "99.99")]
    plan = spark.table(view)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "EvalPython" not in plan


def test_lines_that_daily_loads_missed(spark, tmp_path):
    headers = [
        header("early", "01-01-2018", landed="2018-01-02"),
        header("newer", "03-01-2018", landed="2018-01-03"),
        header("late", "02-01-2018", landed="2018-01-04"),
    ]
    lines = [line("early", "1.00", landed="2018-01-02"), line("early", "2.00", landed="2018-01-03")]
    lines += [line("newer", "3.00", landed="2018-01-01"), line("late", "4.00"), line("late", "4.00")]
    inputs(spark, tmp_path / "raw", headers, lines)
    missed = backfill.backfill_job(spark, str(tmp_path / "raw"))
    assert sorted((r.order_id, str(r.amount), r.reason) for r in missed.collect()) == [
        ("early", "2.00", "late_line"), ("late", "4.00", "late_order"), ("late", "4.00", "late_order"),
    ]


def test_only_touched_months_are_written_again(spark, tmp_path):
    fact = spark.createDataFrame(
        [(dt.date(2018, month, day), month * 100 + day) for month in (1, 2, 3) for day in (1, 2)], "order_date date, n int"
    )
    path = str(tmp_path / "published")
    publishing.publish_months(fact.where("order_date < '2018-02-02'"), path)
    files = lambda month: sorted(f for f in os.listdir(f"{path}/year=2018/month={month}") if f.endswith(".parquet"))
    january, february = files(1), files(2)
    for _ in range(2):  # publishing the same load again changes nothing
        publishing.publish_load(fact, fact.where("order_date >= '2018-02-02'"), path)
        assert sorted(r.n for r in spark.read.parquet(path).collect()) == [101, 102, 201, 202, 301, 302]
    assert files(1) == january and files(2) != february


def test_spellings_of_one_buyer_are_merged(spark):
    names = ["Zoé", "zoé ", "Zoe", None, None, "ZOÉ"]
    customers = spark.createDataFrame([(i, n, "S", "C" if i < 5 else None) for i, n in enumerate(names)], "customer_id long, customer_name string, state string, city string")
    merges = purchases.customer_merges(customers)
    assert rows(merges) == [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4), (5, 5)]
    fact = spark.createDataFrame([(1, Decimal(2)), (0, None), (1, Decimal(3)), (5, None)], "customer_id long, profit decimal(10,2)")
    moved = purchases.repoint_customers(fact, merges)
    report = {r.customer_id: (r.members, r.lines, r.total_profit) for r in purchases.merged_customers(customers, merges, moved).collect()}
    assert report == {0: (2, 3, 5), 2: (1, 0, None), 3: (1, 0, None), 4: (1, 0, None), 5: (1, 1, None)}


def test_retention_and_baskets(spark):
    bought = [("Ann", 1, 2), ("Ann", 1, 3), ("Ann", 3, 4), ("Bob", 1, None), (None, 3, 7)]
    fact = spark.createDataFrame(
        [(name, "S", None, dt.date(2018, month, 9), amount) for name, month, amount in bought],
        "customer_name string, state string, city string, order_date date, amount int",
    )
    january, march = dt.date(2018, 1, 1), dt.date(2018, 3, 1)
    assert rows(purchases.customer_retention(fact)) == [
        (january, 0, 2, 2, Decimal(5)), (january, 2, 2, 1, Decimal(4)), (march, 0, 1, 1, Decimal(7)),
    ]
    products = spark.createDataFrame([(i, "c", str(i)) for i in range(1, 5)], "product_id long, category string, sub_category string")
    items = spark.createDataFrame([(o, p) for o, ps in {"a": [1, 2, 2], "b": [2, 1], "c": [2, 3], "d": [4]}.items() for p in ps], "order_id string, product_id long")
    pairs = {(r.product_a, r.product_b): (r.orders_a, r.orders_b, r.orders_both, r.lift) for r in purchases.bought_together(items, products).collect()}
    assert pairs == {(1, 2): (2, 3, 2, pytest.approx(4 / 3)), (2, 3): (3, 1, 1, pytest.approx(4 / 3))}


def test_raw_csv_keeps_texts_and_reads_missing_values(spark, tmp_path):
    (tmp_path / "h.csv").write_text(
        ' State,Order ID , CustomerName,City,Order Date\nNA,a,"Ann ""A"", Jr\n2nd",  C ,05-01-2018\n,b,nan,na,None\n', encoding="utf-8"
    )
    (tmp_path / "l.csv").write_text("Order ID,Amount,Profit,Quantity,Category,Sub-Category\na,5.00,#N/A,2, NA,1.#IND\n")
    found = orders_from_csv(spark, str(tmp_path / "h.csv"), str(tmp_path / "l.csv"))
    assert rows(found) == [("a", dt.date(2018, 1, 5), 'Ann "A", Jr\n2nd', None, "  C ", " NA", None, 2, Decimal("5.00"), None)]


def test_bounded_stream_joins_near_lines_and_resumes(spark, tmp_path):
    headers = [header("a", "05-01-2018", landed="2018-03-01"), header("b", "06-01-2018", landed="2018-03-02")]
    near = [line("a", "1.00", landed="2018-01-30"), line("a", "2.00", landed="2018-09-17"), line("b", "3.00", landed="2018-03-02")]
    far = [line("a", "4.00", landed="2018-01-29"), line("a", "5.00", landed="2018-09-18")]
    deliver = lambda name, some, schema: spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
    run = lambda: feeds.ingest_pairs(
        spark, str(tmp_path / "headers"), str(tmp_path / "lines"), feeds.StreamPaths(str(tmp_path / "stream")), 1, feeds.pairs_within(30, 200)
    )
    deliver("headers", headers[:1], schemas.ORDER_HEADERS)
    deliver("lines", [near[0], far[0]], schemas.ORDER_LINES)
    assert [str(r.amount) for r in run().collect()] == ["1.00"]
    deliver("headers", headers[1:], schemas.ORDER_HEADERS)
    for some in (near[2:], near[1:2] + far[1:]):
        deliver("lines", some, schemas.ORDER_LINES)
    assert sorted(str(r.amount) for r in run().collect()) == ["1.00", "2.00", "3.00"]
    assert run().count() == 3
