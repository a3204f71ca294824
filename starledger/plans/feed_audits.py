"""Jobs over the raw feeds: parsing reports, ingest with quarantine, orphans, late data.

Each function takes ``(spark, data_dir)`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import audits, star
from starledger.plans.inputs import RawInputs
from starledger.session import scratch_path
from starledger.sources.warehouse import Warehouse


def _raw(spark: SparkSession, data_dir: str) -> RawInputs:
    return RawInputs.from_folder(spark, data_dir)


def parse_dates_strict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.strict_date_texts(_raw(spark, data_dir).order_headers)


def parse_dates_lenient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.lenient_date_texts(_raw(spark, data_dir).order_headers)


def normalize_blanks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.blank_normalized_texts(_raw(spark, data_dir).order_headers)


def impute_mode_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = star.impute_mode_date(_raw(spark, data_dir).order_headers)
    return filled.select("order_id", "order_date_text", "order_date", "imputed")


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unparsed_dates_report(_raw(spark, data_dir).order_headers)


def _ingest(df: DataFrame, quarantine: str) -> DataFrame:
    """Write rows whose status is not ok to ``quarantine``; return every row."""
    df.where(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine)
    return df


def ingest_order_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-schema header ingest: strict date, status, and a quarantine table of unusable rows."""
    return _ingest(audits.header_status(_raw(spark, data_dir).order_headers), scratch_path(spark, "ingest-headers"))


def ingest_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-schema line ingest with a status and a quarantine table of flagged rows."""
    return _ingest(audits.line_status(_raw(spark, data_dir).order_lines), scratch_path(spark, "ingest-lines"))


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.late_order_report(raw.order_headers, audits.read_watermark(raw.load_tracker)[0])


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.late_lines_report(raw.order_headers, raw.order_lines, audits.read_watermark(raw.load_tracker)[0])


def watermark_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.tracker_state(_raw(spark, data_dir).load_tracker)


def new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.new_data_probe(raw.order_headers, audits.read_watermark(raw.load_tracker)[0])


def extract_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.incremental_extract(
        raw.order_headers, raw.order_lines, audits.read_watermark(raw.load_tracker)[0]
    )


def orphan_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.orphan_lines(raw.order_headers, raw.order_lines)


def headers_without_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.headers_without_lines(raw.order_headers, raw.order_lines)


def conflicting_headers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.conflicting_headers(_raw(spark, data_dir).order_headers)


def current_order_headers_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current header per order id, merged into the table that the warehouse at ``root`` keeps.

    Without ``root``, the table starts empty in a fresh folder.
    """
    headers = _raw(spark, data_dir).order_headers
    warehouse = Warehouse(spark, root or scratch_path(spark, "current-headers"))
    return warehouse.merge_table("current_headers", lambda stored: audits.merge_current_headers(stored, headers))


def dedupe_header_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.dedupe_header_records(_raw(spark, data_dir).order_headers)


def customer_name_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.customer_name_variants(_raw(spark, data_dir).order_headers)


def product_spelling_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products split into several members by differently spelled category text."""
    return audits.product_spelling_variants(_raw(spark, data_dir).order_lines)


def watermark_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.watermark_history(raw.load_tracker, raw.order_headers)


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrivals_by_landing_day(_raw(spark, data_dir).order_headers)


def replay_daily_loads_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.replay_daily_loads(raw.order_headers, raw.order_lines)


def target_labels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.target_label_parse(_raw(spark, data_dir).sales_targets)


def sales_targets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical target rule: first number as month, modal strict order year as year."""
    raw = _raw(spark, data_dir)
    return star.fact_sales_targets(raw.sales_targets, star.modal_order_year(raw.order_headers))


def sales_targets_calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar target rule with the historical rule as the fallback."""
    raw = _raw(spark, data_dir)
    return star.fact_sales_targets_calendar(raw.sales_targets, star.modal_order_year(raw.order_headers))
