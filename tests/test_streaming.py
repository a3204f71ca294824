"""Streaming jobs equal their batch counterparts, whatever the arrival order and micro-batching."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starledger.operators import audits
from starledger.plans.first_load import FirstLoad
from starledger.plans.inputs import RawInputs
from starledger.streaming import feeds


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_feeds(spark, odd_dir, tmp_path_factory):
    """The odd feeds split into several files each, lines ordered against headers."""
    root = tmp_path_factory.mktemp("feeds")
    raw = RawInputs.from_folder(spark, odd_dir)
    headers_dir, lines_dir = str(root / "headers"), str(root / "lines")
    raw.order_headers.repartition(4).write.parquet(headers_dir)
    raw.order_lines.orderBy(F.col("landed_at").desc()).repartition(5).write.parquet(lines_dir)
    return raw, headers_dir, lines_dir


def test_ingest_equals_batch_fact_and_survives_restart(spark, odd_dir, split_feeds, tmp_path):
    raw, headers_dir, lines_dir = split_feeds
    paths = feeds.StreamPaths(str(tmp_path / "s"))
    pairs = feeds.ingest_pairs(spark, headers_dir, lines_dir, paths, files_per_trigger=1)
    again = feeds.ingest_pairs(spark, headers_dir, lines_dir, paths, files_per_trigger=1)
    load = FirstLoad.from_folder(spark, odd_dir)
    streamed = feeds.resolve_pair_keys(again, load.dim_customers, load.dim_products)
    assert pairs.count() == again.count()
    assert _rows(streamed) == _rows(load.fact_orders)


def test_monthly_revenue_is_right_after_every_micro_batch(spark, tmp_path):
    """Made-up orders: the report covers what has arrived, and a second run goes on where the first stopped."""
    from starledger import schemas

    header = lambda order, date, name: (order, date, name, "S", "C", None)
    line = lambda order, amount: (order, Decimal(amount), Decimal(1), 1, "Food", "Tea", None)
    headers_dir, lines_dir = str(tmp_path / "headers"), str(tmp_path / "lines")
    paths = feeds.StreamPaths(str(tmp_path / "state"))

    def deliver(headers, lines):
        spark.createDataFrame(headers, schemas.ORDER_HEADERS).coalesce(1).write.mode("append").parquet(headers_dir)
        spark.createDataFrame(lines, schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(lines_dir)
        report = feeds.stream_monthly_revenue(spark, headers_dir, lines_dir, paths)
        return [(r.year, r.month, str(r.total_revenue), r.unique_customers, r.total_orders) for r in report.collect()]

    first = deliver(
        [header("A", "2018-03-01", None), header("B", "2018-03-02", "Bo")], [line("A", "5.00"), line("C", "7.00")]
    )
    assert first == [(2018, 3, "5.00", 1, 2)]
    second = deliver([header("C", "2018-04-01", "Cy"), header("D", "2018-03-02", "Di")], [line("B", "2.50"), line("A", "1.00")])
    assert second == [(2018, 4, "7.00", 1, 1), (2018, 3, "8.50", 2, 3)]


def test_quality_counters_and_dedupe(spark, split_feeds, tmp_path):
    raw, headers_dir, lines_dir = split_feeds
    counters = feeds.stream_quality_counters(
        spark, headers_dir, lines_dir, feeds.StreamPaths(str(tmp_path / "q")), files_per_trigger=1
    ).first()
    assert counters["header_rows"] == raw.order_headers.count()
    assert counters["line_rows"] == raw.order_lines.count()
    assert counters["headers_no_id"] == raw.order_headers.where(F.col("order_id").isNull()).count()
    deduped = feeds.stream_dedupe_headers(spark, headers_dir, feeds.StreamPaths(str(tmp_path / "d")), 1)
    expected = audits.dedupe_header_records(raw.order_headers).select(
        *feeds.RECORD, F.col("first_landed_at").alias("landed_at")
    )
    assert _rows(deduped) == _rows(expected)


def test_new_customers_stream(spark, split_feeds, tmp_path):
    raw, headers_dir, _ = split_feeds
    found = feeds.stream_new_customers(
        spark, headers_dir, raw.customer_keys, feeds.StreamPaths(str(tmp_path / "n")), files_per_trigger=1
    )
    keys = [tuple(r[:3]) for r in found.collect()]
    assert len(keys) == len(set(keys))
    stored = {tuple(r) for r in raw.customer_keys.select("customer_name", "state", "city").collect()}
    assert not (set(keys) & stored)


def test_ingest_streams_csv_landing_files(spark, tmp_path):
    from starledger import schemas
    from starledger.sources.feeds import read_csv

    fixtures = os.path.join(os.path.dirname(__file__), "fixtures")
    headers_csv = os.path.join(fixtures, "List_of_Orders.csv")
    lines_csv = os.path.join(fixtures, "Order Details.csv")
    pairs = feeds.ingest_pairs(spark, headers_csv, lines_csv, feeds.StreamPaths(str(tmp_path / "csv")))
    batch = FirstLoad.from_raw(
        read_csv(spark, headers_csv, schemas.ORDER_HEADERS), read_csv(spark, lines_csv, schemas.ORDER_LINES)
    )
    assert _rows(pairs) == _rows(batch.natural_fact.select(*pairs.columns))
    assert pairs.count() == 7


def _line_stream_rows(spark, folder, out):
    stream = feeds.read_line_stream(spark, str(folder))
    query = (
        stream.writeStream.format("parquet").option("path", str(out / "rows"))
        .option("checkpointLocation", str(out / "progress")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(str(out / "rows")).collect()


def test_csv_stream_matches_columns_by_name(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "Profit,Amount,Order ID,landed_at,Sub-Category,Category,Quantity\n"
        "-3.50,20.00,B-1,2024-05-06 07:08:09,Chairs,Furniture,2\n"
    )
    (row,) = _line_stream_rows(spark, folder, tmp_path)
    assert (row.order_id, str(row.amount), str(row.profit), row.quantity) == ("B-1", "20.00", "-3.50", 2)
    assert (row.category, row.sub_category, str(row.landed_at)) == ("Furniture", "Chairs", "2024-05-06 07:08:09")


def test_csv_stream_refuses_a_file_with_another_column_order(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.csv").write_text("Order ID,Amount,Profit,Quantity,Category,Sub-Category\nB-1,20.00,-3.50,2,F,C\n")
    (folder / "b.csv").write_text("Order ID,Profit,Amount,Quantity,Category,Sub-Category\nB-2,-3.50,20.00,2,F,C\n")
    with pytest.raises(StreamingQueryException):
        _line_stream_rows(spark, folder, tmp_path)


def test_ingest_joins_stored_rows_and_lets_go_of_old_ones(spark, tmp_path):
    """Made-up orders over three micro-batches, the first of them long before the others."""
    from starledger import schemas

    noon = lambda day: dt.datetime.fromisoformat(f"{day}T12:00")
    header = lambda order, day: (order, "2018-01-01", "Ann", "S", "C", noon(day))
    line = lambda order, amount, day: (order, Decimal(amount), Decimal(1), 1, "Food", "Tea", noon(day))
    deliveries = [
        ([header("a", "2018-01-01")], [line("b", "1.00", "2018-01-01")]),
        ([header("b", "2018-09-01"), header("c", "2018-09-01")], [line("c", "2.00", "2018-09-01")]),
        ([header("c", "2018-12-01")], [line("a", "3.00", "2018-12-01"), line("b", "4.00", "2018-12-01"), line("c", "5.00", "2018-12-01")]),
    ]
    headers_dir, lines_dir = str(tmp_path / "headers"), str(tmp_path / "lines")
    for headers, lines in deliveries:
        spark.createDataFrame(headers, schemas.ORDER_HEADERS).coalesce(1).write.mode("append").parquet(headers_dir)
        spark.createDataFrame(lines, schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(lines_dir)

    def ingest(name, delays=None):
        pairs = feeds.ingest_pairs(spark, headers_dir, lines_dir, feeds.StreamPaths(str(tmp_path / name)), 1, delays)
        kept = sorted(f.name for f in (tmp_path / name / "out" / "order_feeds" / "rows").iterdir())
        # Rows in a state store would make the time of a backlog grow with every single row.
        assert not list((tmp_path / name / "checkpoints").glob("*/state"))
        return sorted((r.order_id, str(r.amount)) for r in pairs.collect()), kept

    near = [("b", "4.00"), ("c", "2.00"), ("c", "5.00"), ("c", "5.00")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Clocks go back between September and December there; a day still has 24 hours.
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert ingest("bounded", feeds.pairs_within(30, 91)) == (near, ["batch=1", "batch=2"])
        assert ingest("closer", feeds.pairs_within(91, 90))[0] == [("c", "2.00"), ("c", "2.00"), ("c", "5.00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    everything = sorted([*near, ("a", "3.00"), ("b", "1.00"), ("c", "2.00")])
    assert ingest("any") == (everything, ["batch=0", "batch=1", "batch=2"])


def test_stored_feeds_and_pairs_are_compact(spark, split_feeds, tmp_path):
    """A long backlog is stored twice, as feeds and as pairs, beside what its join shuffles."""
    _, headers_dir, lines_dir = split_feeds
    feeds.ingest_pairs(spark, headers_dir, lines_dir, feeds.StreamPaths(str(tmp_path)), delays=feeds.pairs_within(30, 200))
    for stored in ("order_feeds/rows", "order_pairs"):
        files = list((tmp_path / "out" / stored).glob("batch=*/*.parquet"))
        assert files and all(f.name.endswith(".zstd.parquet") for f in files)
