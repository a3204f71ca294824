"""Find and append the fact rows that strict daily loads lost.

A daily load takes the header rows that landed that day and are dated after the
high-water mark, with the lines that are there by then. So each pair of a header
and a line is either loaded on the header's landing day or never, and both rows
alone tell which. No load has to be replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import parse_date_strict
from starledger.operators import audits, star
from starledger.operators.keys import lookup
from starledger.plans.first_load import FirstLoad
from starledger.plans.inputs import RawInputs
from starledger.session import scratch_path, write_and_read
from starledger.sources.warehouse import Warehouse


def facts_by_fate(headers: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """All fact rows with the ``reason`` why daily loads miss them: 'late_order', 'late_line' or null."""
    typed = headers.select(
        "order_id", *star.CUSTOMER_KEY, F.to_date("landed_at").alias("landing_date"), parse_date_strict("order_date").alias("d")
    )
    # One row per landing day, far fewer than headers.
    marks = audits.landing_days(typed).select("landing_date", "_mark_before")
    kept = typed.where(star.after_watermark(F.col("d"), star.EPOCH_WATERMARK)).where("order_id is not null")
    kept = lookup(kept.join(marks, "landing_date"), customers, star.CUSTOMER_KEY, "customer_id")
    pairs = kept.join(
        lines.where("order_id is not null").withColumn("line_date", F.to_date("landed_at")).drop("landed_at").hint("merge"),
        "order_id",
    )
    reason = F.when(F.col("d") <= F.col("_mark_before"), "late_order").when(
        F.col("line_date") > F.col("landing_date"), "late_line"
    )
    named = pairs.withColumns({"order_date": F.col("d"), "reason": reason})
    return lookup(named, products, star.PRODUCT_KEY, "product_id").select(*star.FACT_COLUMNS, "reason")


def append_missed(wh: Warehouse, missed: DataFrame) -> None:
    """Append missed fact rows as a batch of their own; the high-water mark stays."""
    batch_id = wh.last_committed_batch() + 1
    wh.write_batch("fact_orders", missed, batch_id)
    wh.commit(batch_id, audits.read_watermark(wh.tracker())[0])


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store what the daily loads loaded, append what they missed, and return the missed rows."""
    raw = RawInputs.from_folder(spark, data_dir)
    first = FirstLoad.from_raw(raw.order_headers, raw.order_lines)
    facts, seen = write_and_read(
        facts_by_fate(raw.order_headers, raw.order_lines, first.dim_customers, first.dim_products),
        "facts-by-fate",
        {"last": F.max("order_date")},
    )
    wh = Warehouse(spark, scratch_path(spark, "backfill"))
    wh.create_tables()
    wh.write_batch("fact_orders", facts.where("reason is null"), 1)
    wh.commit(1, dt.datetime.combine(seen["last"] or star.EPOCH_WATERMARK.date(), dt.time()))
    missed = facts.where("reason is not null")
    append_missed(wh, missed)
    return missed
