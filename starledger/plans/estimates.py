"""Jobs for approximate statistics and the revenue trend forecast.

Each function takes ``(spark, data_dir)`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import approximate, reports
from starledger.plans.first_load import FirstLoad
from starledger.plans.inputs import RawInputs


def approx_monthly_unique_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    load = FirstLoad.from_folder(spark, data_dir)
    return approximate.approx_monthly_unique_customers(load.dim_date, reports.with_customer_key(load.natural_fact))


def approx_amount_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_amount_quantiles(RawInputs.from_folder(spark, data_dir).order_lines)


def approx_top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_products(RawInputs.from_folder(spark, data_dir).order_lines)


def approx_duplicate_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_duplicate_rate(FirstLoad.from_folder(spark, data_dir).natural_fact)


def revenue_trend_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.revenue_trend_forecast_by_key(FirstLoad.from_folder(spark, data_dir).natural_fact)
