"""Each query agrees with its oracle SQL on the small tables and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from starledger.plans import backfill, feed_audits, first_load, insights, loads, publishing, transform
from starledger.plans import oracle_sql as sql

CASES = [
    (feed_audits.parse_dates_strict_report, sql.STRICT_DATE_TEXTS_SQL),
    (feed_audits.normalize_blanks_report, sql.BLANK_NORMALIZED_TEXTS_SQL),
    (feed_audits.watermark_state, sql.TRACKER_STATE_SQL),
    (feed_audits.extract_increment, sql.INCREMENTAL_EXTRACT_SQL),
    (feed_audits.new_data, sql.NEW_DATA_PROBE_SQL),
    (feed_audits.late_orders, sql.LATE_ORDER_REPORT_SQL),
    (feed_audits.late_lines, sql.LATE_LINES_REPORT_SQL),
    (feed_audits.orphan_line_report, sql.ORPHAN_LINES_SQL),
    (feed_audits.headers_without_lines_report, sql.HEADERS_WITHOUT_LINES_SQL),
    (feed_audits.conflicting_headers_report, sql.CONFLICTING_HEADERS_SQL),
    (feed_audits.current_order_headers_table, sql.CURRENT_ORDER_HEADERS_SQL),
    (feed_audits.dedupe_header_records_report, sql.DEDUPE_HEADER_RECORDS_SQL),
    (feed_audits.watermark_history_report, sql.WATERMARK_HISTORY_SQL),
    (feed_audits.late_arrivals_report, sql.LATE_ARRIVALS_SQL),
    (feed_audits.replay_daily_loads_report, sql.REPLAY_DAILY_LOADS_SQL),
    (feed_audits.sales_targets_table, sql.FACT_SALES_TARGETS_SQL),
    (first_load.dim_customers_table, sql.DIM_CUSTOMERS_SQL),
    (first_load.dim_products_table, sql.DIM_PRODUCTS_SQL),
    (first_load.dim_date_table, sql.DIM_DATE_SQL),
    (first_load.fact_orders_table, sql.FACT_ORDERS_SQL),
    (first_load.stg_fact_orders_table, sql.STG_FACT_ORDERS_SQL),
    (first_load.top_revenue_view, sql.TOP_REVENUE_SQL),
    (first_load.monthly_revenue_report, sql.MONTHLY_REVENUE_SQL),
    (first_load.daily_revenue_report, sql.DAILY_REVENUE_SQL),
    (first_load.top_customers_report, sql.TOP_CUSTOMERS_SQL),
    (first_load.customer_profit_ranking_report, sql.CUSTOMER_PROFIT_RANKING_SQL),
    (first_load.monthly_revenue_by_category_report, sql.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    (first_load.order_revenue_rank_report, sql.ORDER_REVENUE_RANK_SQL),
    (first_load.null_measures_check, sql.NULL_MEASURES_SQL),
    (first_load.duplicate_rate_check, sql.DUPLICATE_RATE_SQL),
    (first_load.null_customers_check, sql.NULL_CUSTOMERS_SQL),
    (first_load.null_products_check, sql.NULL_PRODUCTS_SQL),
    (first_load.orphan_products_check, sql.ORPHAN_PRODUCTS_SQL),
    (first_load.model_tests_report, sql.MODEL_TESTS_SQL),
    (first_load.check_keys_report, sql.CHECK_KEYS_SQL),
    (first_load.check_type_bounds_report, sql.CHECK_TYPE_BOUNDS_SQL),
    (first_load.check_foreign_keys_report, sql.CHECK_FOREIGN_KEYS_SQL),
    (first_load.staging_rejects_report, sql.STAGING_REJECTS_SQL),
    (first_load.quality_gate_report, sql.QUALITY_GATE_SQL),
    (transform.transformed_orders, sql.TRANSFORM_STAR_SQL),
    (publishing.live_ranking_job, sql.LIVE_RANKING_SQL),
    (publishing.publish_month_folders_job, sql.MONTH_FOLDERS_SQL),
    (backfill.backfill_job, sql.MISSED_LINES_SQL),
    (insights.merge_customer_spellings, sql.MERGED_CUSTOMERS_SQL),
    (insights.customer_retention_report, sql.CUSTOMER_RETENTION_SQL),
    (insights.products_bought_together_report, sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (feed_audits.ingest_order_headers_job, sql.INGEST_ORDER_HEADERS_SQL),
    (feed_audits.ingest_order_lines_job, sql.INGEST_ORDER_LINES_SQL),
    (feed_audits.product_spelling_variants_report, sql.PRODUCT_SPELLING_VARIANTS_SQL),
    (loads.upsert_customer_dim_job, sql.UPSERT_CUSTOMER_DIM_SQL),
    (loads.upsert_product_dim_job, sql.UPSERT_PRODUCT_DIM_SQL),
    (loads.resolve_fact_keys_job, sql.RESOLVE_FACT_KEYS_SQL),
    (loads.etl_batch_job, sql.ETL_BATCH_COUNTS_SQL),
    (loads.resume_after_failure_job, sql.RESUMED_BATCH_COUNTS_SQL),
    (loads.initial_load_job, sql.INITIAL_LOAD_COUNTS_SQL),
    (loads.rerun_is_noop_job, sql.RERUN_COUNTS_SQL),
    (loads.rebuild_with_stored_keys_job, sql.REBUILD_WITH_STORED_KEYS_SQL),
    (loads.daily_run_job, sql.DAILY_RUN_SQL),
    (feed_audits.customer_name_variants_report, sql.CUSTOMER_NAME_VARIANTS_SQL),
    (loads.refresh_reports_job, sql.REFRESH_REPORTS_SQL),
    (loads.build_models_job, sql.BUILD_MODELS_SQL),
    (feed_audits.parse_dates_lenient_report, sql.LENIENT_DATE_TEXTS_SQL),
    (feed_audits.unparsed_dates, sql.UNPARSED_DATES_SQL),
    (feed_audits.impute_mode_date_report, sql.IMPUTE_MODE_DATE_SQL),
    (loads.build_star_job, sql.BUILD_STAR_COUNTS_SQL),
    (feed_audits.target_labels_report, sql.TARGET_LABEL_PARSE_SQL),
    (feed_audits.sales_targets_calendar_table, sql.FACT_SALES_TARGETS_CALENDAR_SQL),
]


@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_on_odd_tables(spark, odd_dir, job, oracle):
    assert_same_rows(job(spark, odd_dir), odd_dir, oracle)


@pytest.mark.parametrize(
    "job,oracle",
    [
        (first_load.fact_orders_table, sql.FACT_ORDERS_SQL),
        (first_load.monthly_revenue_report, sql.MONTHLY_REVENUE_SQL),
        (first_load.top_revenue_view, sql.TOP_REVENUE_SQL),
    ],
)
def test_matches_oracle_on_small_tables(spark, sf_small, job, oracle):
    assert assert_same_rows(job(spark, sf_small), sf_small, oracle) > 0


def test_monthly_revenue_is_newest_first(spark, sf_small):
    rows = [(r["year"], r["month"]) for r in first_load.monthly_revenue_report(spark, sf_small).collect()]
    assert rows == sorted(rows, reverse=True)


def test_pick_over_natural_keys_equals_pick_over_ids(spark, odd_dir):
    from collections import Counter

    from starledger.operators import staging
    from starledger.plans.first_load import FirstLoad

    load = FirstLoad.from_folder(spark, odd_dir)
    by_id = staging.stg_fact_orders(load.fact_orders).select("order_id", "order_date", "quantity", "amount", "profit")
    by_key = staging.stg_fact_orders_by_key(load.natural_fact).select(
        "order_id", "order_date", "quantity", "amount", "profit"
    )
    assert Counter(map(tuple, by_id.collect())) == Counter(map(tuple, by_key.collect()))
