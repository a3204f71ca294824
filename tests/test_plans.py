"""Physical plans: no Python in core reports, no single-partition windows, pruned scans."""

from __future__ import annotations

import re

from starledger.plans import first_load


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_core_reports_stay_in_the_jvm(spark, sf_small):
    for job in (
        first_load.fact_orders_table,
        first_load.stg_fact_orders_table,
        first_load.monthly_revenue_report,
        first_load.top_customers_report,
        first_load.quality_gate_report,
    ):
        text = plan_text(job(spark, sf_small))
        assert "EvalPython" not in text, job.__name__


def test_rankings_never_use_a_single_partition(spark, sf_small):
    for job in (first_load.top_revenue_view, first_load.customer_profit_ranking_report, first_load.dim_customers_table):
        text = formatted(job(spark, sf_small))
        assert "SinglePartition" not in text, job.__name__
        assert "Window" not in text or "partitionspec=[]" not in text.lower(), job.__name__


def test_monthly_report_reads_only_needed_columns(spark, sf_small):
    text = formatted(first_load.monthly_revenue_report(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    lines = [s for s in schemas if "amount" in s]
    assert lines and all("sub_category" not in s and "profit" not in s for s in lines)


def test_header_line_join_is_shuffled(spark, sf_small):
    text = formatted(first_load.fact_orders_table(spark, sf_small))
    assert "SortMergeJoin" in text


def test_staging_pick_is_trimmed_before_the_shuffle(spark, sf_small):
    from starledger.operators import staging

    load = first_load.FirstLoad.from_folder(spark, sf_small)
    for staged in (staging.stg_fact_orders(load.fact_orders), staging.stg_fact_orders_by_key(load.natural_fact)):
        assert "WindowGroupLimit" in formatted(staged)


def test_dimension_broadcast_bound_is_configurable(spark, sf_small):
    from starledger.operators.keys import BROADCAST_MAX_ROWS_SETTING

    def hinted(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    try:
        spark.conf.set(BROADCAST_MAX_ROWS_SETTING, "0")
        without_hint = first_load.fact_orders_table(spark, sf_small)
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_SETTING)
    assert hinted(first_load.fact_orders_table(spark, sf_small))
    assert not hinted(without_hint)
