"""Incremental, retry-safe loads of the warehouse and the daily job around them.

One load (``run_batch``):

1. Read the high-water mark W and the last committed batch id from the
   tracker, with no side effect; the new batch id is one higher.
2. Batch headers are header rows whose strictly parsed date is after W;
   batch lines are lines whose order id equals a batch header's.
3. New customer and product members are the batch's natural keys not yet
   stored, numbered after the largest stored id in natural-key order, so
   stored ids never change and ids never depend on row order.
4. Write the five star tables into their ``batch_id`` folders (replacing any
   leftovers of an earlier failed attempt), then write the tracker row last.

``daily_run`` adds the probe, a quality gate over the candidate rows before
the commit, and the rebuild of models and reports afterwards.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import audits, quality, reports, staging, star
from starledger.operators.keys import assign_ids, one_id_per_key, unseen_members
from starledger.plans import transform
from starledger.plans.inputs import RawInputs
from starledger.session import run_concurrently, scratch_path, write_and_read
from starledger.sources.warehouse import REPORT_COMMENT, STAR_TABLES, TRACKER, Warehouse

LOAD_TABLES = (*STAR_TABLES, TRACKER)


def upsert_members(
    stored: DataFrame, candidates: DataFrame, keys: tuple[str, ...], id_col: str
) -> DataFrame:
    """Natural keys of ``candidates`` missing from ``stored``, numbered after its largest id."""
    top = stored.agg(F.max(id_col).alias("m")).first()["m"] or 0
    return assign_ids(unseen_members(candidates, stored, keys), keys, id_col, start=int(top) + 1)


@dataclass
class BatchCandidate:
    """Everything one load would write, built lazily from the feeds and the committed state."""

    headers_raw: DataFrame
    lines_raw: DataFrame
    targets_raw: DataFrame
    warehouse: Warehouse

    @cached_property
    def last_batch(self) -> int:
        return self.warehouse.last_committed_batch()

    @cached_property
    def watermark(self) -> dt.datetime:
        return audits.read_watermark(self.warehouse.tracker())[0]

    @property
    def batch_id(self) -> int:
        return self.last_batch + 1

    @cached_property
    def _batch(self) -> tuple[DataFrame, dict]:
        # The parsed batch is read by every star table; write it once.
        return write_and_read(
            star.batch_headers(self.headers_raw, self.watermark),
            "batch-headers",
            {"n": F.count(F.lit(1)), "d": F.max("order_date")},
        )

    @property
    def headers(self) -> DataFrame:
        return self._batch[0]

    @property
    def batch_stats(self) -> tuple[int, dt.date | None]:
        stats = self._batch[1]
        return int(stats["n"]), stats["d"]

    @property
    def is_empty(self) -> bool:
        return self.batch_stats[0] == 0

    @cached_property
    def stored_customers(self) -> DataFrame:
        return self.warehouse.table("dim_customers", self.last_batch).select("customer_id", *star.CUSTOMER_KEY)

    @cached_property
    def stored_products(self) -> DataFrame:
        return self.warehouse.table("dim_products", self.last_batch).select("product_id", *star.PRODUCT_KEY)

    @cached_property
    def new_customers(self) -> DataFrame:
        return upsert_members(self.stored_customers, self.headers, star.CUSTOMER_KEY, "customer_id")

    @cached_property
    def new_products(self) -> DataFrame:
        products = star.loaded_products(self.lines_raw, self.headers, self.stored_products)
        return upsert_members(self.stored_products, products, star.PRODUCT_KEY, "product_id")

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.headers)

    @cached_property
    def fact_orders(self) -> DataFrame:
        customers = one_id_per_key(self.stored_customers, star.CUSTOMER_KEY, "customer_id").unionByName(
            self.new_customers
        )
        products = one_id_per_key(self.stored_products, star.PRODUCT_KEY, "product_id").unionByName(
            self.new_products
        )
        return star.fact_orders(self.headers, self.lines_raw, customers, products)

    @cached_property
    def fact_sales_targets(self) -> DataFrame:
        return star.fact_sales_targets(self.targets_raw, _modal_year(self.headers))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.new_customers,
            "dim_products": self.new_products,
            "dim_date": self.dim_date,
            "fact_orders": self.fact_orders,
            "fact_sales_targets": self.fact_sales_targets,
        }


def _modal_year(batch: DataFrame) -> int | None:
    """Most frequent order year of typed batch headers (smallest on a tie)."""
    return star.mode_value(batch, F.year("order_date"))


def _counts_frame(spark: SparkSession, counts: dict[str, int], column: str) -> DataFrame:
    return spark.createDataFrame(
        [(t, int(counts.get(t, 0))) for t in LOAD_TABLES], f"table_name string, {column} bigint"
    )


def write_candidate(candidate: BatchCandidate) -> dict[str, int]:
    """Write the five star tables of a candidate into its (uncommitted) batch folders.

    Both new-member numberings, then all five table writes, run concurrently;
    callers commit only after this returns, so every table is complete first.
    """
    wh = candidate.warehouse
    # Write the parsed batch once, before threads would each start writing it.
    candidate.batch_stats
    run_concurrently(lambda: candidate.new_customers, lambda: candidate.new_products)
    tables = candidate.tables()
    counts = run_concurrently(
        *[(lambda t=t, df=df: wh.write_batch(t, df, candidate.batch_id)) for t, df in tables.items()]
    )
    return dict(zip(tables, counts))


def run_batch(
    candidate: BatchCandidate,
    on_table_written: Callable[[str, int], None] | None = None,
) -> dict[str, int]:
    """Write one load and commit it; return rows written per table (all 0 for an empty batch)."""
    if candidate.is_empty:
        return {t: 0 for t in LOAD_TABLES}
    wh = candidate.warehouse
    if on_table_written is None:
        written = write_candidate(candidate)
    else:
        written = {}
        for table, df in candidate.tables().items():
            written[table] = wh.write_batch(table, df, candidate.batch_id)
            on_table_written(table, written[table])
    last_date = candidate.batch_stats[1]
    wh.commit(candidate.batch_id, dt.datetime.combine(last_date, dt.time()))
    written[TRACKER] = 1
    return written


def seeded_warehouse(spark: SparkSession, raw: RawInputs, label: str) -> Warehouse:
    wh = Warehouse(spark, scratch_path(spark, label))
    wh.seed(raw.load_tracker, raw.customer_keys, raw.product_keys)
    return wh


def _candidate(raw: RawInputs, wh: Warehouse) -> BatchCandidate:
    return BatchCandidate(raw.order_headers, raw.order_lines, raw.sales_targets, wh)


def etl_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental load past the stored watermark into a fresh warehouse seeded with the stored state."""
    raw = RawInputs.from_folder(spark, data_dir)
    wh = seeded_warehouse(spark, raw, "etl-batch")
    return _counts_frame(spark, run_batch(_candidate(raw, wh)), "rows_written")


def initial_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the whole input into an empty warehouse (watermark 1900-01-01, batch 1)."""
    raw = RawInputs.from_folder(spark, data_dir)
    wh = Warehouse(spark, scratch_path(spark, "initial-load"))
    wh.create_tables()
    return _counts_frame(spark, run_batch(_candidate(raw, wh)), "rows_written")


def rerun_is_noop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written by a second load on unchanged inputs after a committed one (all zero)."""
    raw = RawInputs.from_folder(spark, data_dir)
    wh = seeded_warehouse(spark, raw, "rerun")
    run_batch(_candidate(raw, wh))
    return _counts_frame(spark, run_batch(_candidate(raw, wh)), "rows_written")


class SimulatedStop(RuntimeError):
    """Raised to stop a load part-way, as a crash would."""


def resume_after_failure_job(spark: SparkSession, data_dir: str, stop_after: int = 2) -> DataFrame:
    """Stop a load after ``stop_after`` star tables, check it stays invisible, rerun it.

    Returns the rows stored under the new batch id after the rerun.
    """
    raw = RawInputs.from_folder(spark, data_dir)
    wh = seeded_warehouse(spark, raw, "resume")
    before = wh.last_committed_batch()
    seen: list[str] = []

    def stop(table: str, _rows: int) -> None:
        seen.append(table)
        if len(seen) >= stop_after:
            raise SimulatedStop(table)

    first = _candidate(raw, wh)
    batch_id = first.batch_id
    try:
        run_batch(first, stop)
    except SimulatedStop:
        pass
    if wh.last_committed_batch() != before:
        raise RuntimeError("a stopped load must not be committed")
    run_batch(_candidate(raw, wh))
    stored = {
        t: wh.uncommitted(t).where(F.col("batch_id") == batch_id).count() for t in STAR_TABLES
    }
    stored[TRACKER] = wh.tracker().where(F.col("batch_id") == batch_id).count()
    return _counts_frame(spark, stored, "rows_stored")


def upsert_customer_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customer members plus the batch's new buyers, written as the new batch."""
    raw = RawInputs.from_folder(spark, data_dir)
    wh = seeded_warehouse(spark, raw, "upsert-customers")
    cand = _candidate(raw, wh)
    wh.write_batch("dim_customers", cand.new_customers, cand.batch_id)
    return wh.uncommitted("dim_customers").select("customer_id", *star.CUSTOMER_KEY, "batch_id")


def upsert_product_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored product members plus the batch's new products, written as the new batch."""
    raw = RawInputs.from_folder(spark, data_dir)
    wh = seeded_warehouse(spark, raw, "upsert-products")
    cand = _candidate(raw, wh)
    wh.write_batch("dim_products", cand.new_products, cand.batch_id)
    return wh.uncommitted("dim_products").select("product_id", *star.PRODUCT_KEY, "batch_id")


def resolve_fact_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the incremental batch keyed against stored plus new members."""
    raw = RawInputs.from_folder(spark, data_dir)
    wh = seeded_warehouse(spark, raw, "resolve-keys")
    return _candidate(raw, wh).fact_orders


def rebuild_with_stored_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole fact from all raw history, keeping every stored surrogate id.

    Kept headers are all whose date parses strictly, at any date. Unseen
    members are appended to the dimensions; facts, dates and targets are
    replaced in full. All are written under a new batch id that is committed
    with the unchanged watermark; until then the earlier fact stays readable.
    """
    raw = RawInputs.from_folder(spark, data_dir)
    wh = seeded_warehouse(spark, raw, "rebuild")
    batch_id = wh.last_committed_batch() + 1
    headers = star.typed_headers(raw.order_headers).where(F.col("order_date").isNotNull())
    stored_c = wh.table("dim_customers").select("customer_id", *star.CUSTOMER_KEY)
    stored_p = wh.table("dim_products").select("product_id", *star.PRODUCT_KEY)
    new_c = upsert_members(stored_c, headers, star.CUSTOMER_KEY, "customer_id")
    products = star.loaded_products(raw.order_lines, headers, stored_p)
    new_p = upsert_members(stored_p, products, star.PRODUCT_KEY, "product_id")
    wh.write_batch("dim_customers", new_c, batch_id)
    wh.write_batch("dim_products", new_p, batch_id)
    fact = star.fact_orders(
        headers,
        raw.order_lines,
        one_id_per_key(wh.uncommitted("dim_customers"), star.CUSTOMER_KEY, "customer_id"),
        one_id_per_key(wh.uncommitted("dim_products"), star.PRODUCT_KEY, "product_id"),
    )
    wh.write_batch("fact_orders", fact, batch_id)
    wh.write_batch("dim_date", star.dim_date(headers), batch_id)
    wh.write_batch("fact_sales_targets", star.fact_sales_targets(raw.sales_targets, _modal_year(headers)), batch_id)
    # The rebuild is committed as its own batch with the unchanged high-water
    # mark, so readers see it and later incremental loads start where they would.
    wh.commit(batch_id, audits.read_watermark(wh.tracker())[0], replaces_history=True)
    return wh.table("fact_orders").drop("batch_id")


def publish_ranking(wh: Warehouse) -> str:
    """Publish the revenue ranking as a view over the stored staging table; return the view's name."""
    return wh.publish_view("top_revenue", staging.RANKING_VIEW_SQL.format(table=wh.catalog_name("stg_fact_orders")))


def store_staging(wh: Warehouse) -> DataFrame:
    """Rebuild the stored staging table from the committed fact; views over it follow."""
    return wh.replace_report("stg_fact_orders", staging.stg_fact_orders(wh.table("fact_orders").drop("batch_id")))


def build_models(wh: Warehouse) -> DataFrame:
    """Rebuild the staging table and publish the ranking as a view over it."""
    stored = store_staging(wh)
    view = wh.spark.table(publish_ranking(wh))
    return wh.spark.createDataFrame(
        [("stg_fact_orders", "table", stored.count()), ("top_revenue", "view", view.count())],
        "model_name string, kind string, row_count bigint",
    )


def refresh_reports(wh: Warehouse) -> DataFrame:
    """Recompute both stored reports in full from the committed star and label them."""
    fact = wh.table("fact_orders").drop("batch_id")
    monthly = reports.monthly_revenue(wh.table("dim_date").drop("batch_id"), fact)
    top = reports.top_customers(wh.table("dim_customers").drop("batch_id"), fact)
    rows = []
    for name, df in (("monthly_revenue_view", monthly), ("top_customers_view", top)):
        stored = wh.replace_report(name, df, REPORT_COMMENT)
        rows.append((name, stored.count(), wh.table_comment(name)))
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint, comment string")


def _first_load_warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    raw = RawInputs.from_folder(spark, data_dir)
    wh = Warehouse(spark, scratch_path(spark, label))
    wh.create_tables()
    run_batch(_candidate(raw, wh))
    return wh


def build_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load, then build the staging table and the ranking view."""
    return build_models(_first_load_warehouse(spark, data_dir, "models"))


def refresh_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load, then refresh both stored reports."""
    return refresh_reports(_first_load_warehouse(spark, data_dir, "reports"))


def daily_run(raw: RawInputs, wh: Warehouse) -> DataFrame:
    """Probe, extract, transform, gate, commit, rebuild models and refresh reports.

    The gate runs over the candidate batch (its fact rows, and stored plus
    new dimension members) after the candidate tables are written to their
    uncommitted batch folders and before the tracker commit. A critical
    failure leaves the tracker unchanged and skips models and reports.
    """
    spark = raw.spark
    cand = _candidate(raw, wh)
    probe = audits.new_data_probe(raw.order_headers, cand.watermark).first()
    committed: dict[str, int] = {t: 0 for t in LOAD_TABLES}
    gate_passed = True
    if probe["has_new"]:
        written = write_candidate(cand)
        staged = {t: wh.uncommitted(t).where(F.col("batch_id") == cand.batch_id).drop("batch_id") for t in STAR_TABLES}
        gate = quality.quality_gate(
            staged["fact_orders"],
            cand.stored_customers.unionByName(staged["dim_customers"]),
            cand.stored_products.unionByName(staged["dim_products"]),
        )
        gate_passed = all(r["gate_passed"] for r in gate.select("gate_passed").collect())
        if gate_passed:
            wh.commit(cand.batch_id, dt.datetime.combine(cand.batch_stats[1], dt.time()))
            committed = {**written, TRACKER: 1}
    if gate_passed:
        build_models(wh)
        refresh_reports(wh)
    counts = _counts_frame(spark, committed, "rows_committed")
    return counts.withColumn("gate_passed", F.lit(gate_passed))


def daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled daily job over a fresh warehouse seeded with the stored state."""
    raw = RawInputs.from_folder(spark, data_dir)
    return daily_run(raw, seeded_warehouse(spark, raw, "daily"))


def build_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five frames that the in-memory transform makes of all raw rows."""
    frames = transform.star_frames(RawInputs.from_folder(spark, data_dir))
    counts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(table).alias("table_name"), "row_count")
        for table, df in frames.tables().items()
    ]
    return functools.reduce(DataFrame.unionAll, counts)
