"""Incremental load that sets faulty lines aside and commits the rest.

One pass labels each line by the first rule it breaks. Faulty lines never reach
the dimensions or the fact; they are stored with their order and reason in the
warehouse's quarantine. The quality gate then judges the rows about to be
committed, and a critical failure raises before anything becomes visible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import quality, star
from starledger.plans import loads
from starledger.plans.inputs import RawInputs
from starledger.sources.warehouse import Warehouse

# Rules in the order a line is assigned to them.
REASONS = {
    "null_measure": "amount IS NULL OR profit IS NULL OR quantity IS NULL",
    "null_product": "category IS NULL OR sub_category IS NULL",
}
COLUMNS = ("order_id", "order_date", "customer_id", "product_id", *star.PRODUCT_KEY, "quantity", "amount", "profit", "reason")


def fault() -> Column:
    """The first rule that a line breaks, or null."""
    return F.coalesce(*[F.when(F.expr(rule), F.lit(name)) for name, rule in REASONS.items()])


def commit_checked(batch: loads.BatchCandidate) -> None:
    """Write a batch, check what was written, and commit it only if no critical check fails."""
    wh = batch.warehouse
    loads.write_candidate(batch)
    new = {
        table: wh.uncommitted(table).where(F.col("batch_id") == batch.batch_id).drop("batch_id")
        for table in ("fact_orders", "dim_customers", "dim_products")
    }
    products = batch.stored_products.unionByName(new["dim_products"])
    quality.enforce_gate(quality.batch_gate(new["fact_orders"], products, new["dim_customers"], new["dim_products"]))
    wh.commit(batch.batch_id, dt.datetime.combine(batch.batch_stats[1], dt.time()))


def load_with_quarantine(raw: RawInputs, wh: Warehouse) -> DataFrame:
    """Load what lies past the watermark; return every line of the batch and where it went.

    Lines with a ``reason`` are in quarantine and have no ids; the others are committed facts.
    """
    sound = raw.order_lines.where(fault().isNull())
    batch = loads.BatchCandidate(raw.order_headers, sound, raw.sales_targets, wh)
    faulty = star.header_line_pairs(batch.headers, raw.order_lines.where(fault().isNotNull()))
    no_id = F.lit(None).cast("bigint")
    faulty = faulty.select("*", no_id.alias("customer_id"), no_id.alias("product_id"), fault().alias("reason")).select(*COLUMNS)
    if batch.is_empty:
        return faulty
    aside = wh.set_aside(faulty, batch.batch_id)
    commit_checked(batch)
    loaded = wh.table("fact_orders").where(F.col("batch_id") == batch.batch_id).drop("batch_id")
    members = wh.table("dim_products").select("product_id", *star.PRODUCT_KEY)
    named = loaded.join(members, "product_id").withColumn("reason", F.lit(None).cast("string"))
    return named.select(*COLUMNS).unionAll(aside)


def load_with_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One such load into a fresh warehouse seeded with the stored state."""
    raw = RawInputs.from_folder(spark, data_dir)
    return load_with_quarantine(raw, loads.seeded_warehouse(spark, raw, "quarantine"))
