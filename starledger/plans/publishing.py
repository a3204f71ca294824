"""Outputs for other readers: month folders of the fact, and the ranking view that follows its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import audits, star
from starledger.plans import loads
from starledger.plans.first_load import FirstLoad
from starledger.plans.inputs import RawInputs
from starledger.session import scratch_path, write_and_read
from starledger.sources.warehouse import Warehouse

MONTH = ("year", "month")


def with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})


def publish_months(fact: DataFrame, path: str) -> None:
    """Write ``fact`` to one folder per calendar month, replacing exactly the months it holds.

    Rows are gathered by month first, so a month has few files; Spark splits large months.
    """
    rows = with_month(fact).hint("rebalance", *MONTH)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*MONTH).parquet(path)


def publish_load(fact: DataFrame, new: DataFrame, path: str) -> DataFrame:
    """Publish all ``fact`` rows of the months that ``new`` rows fall in; return those months."""
    months, _ = write_and_read(with_month(new).select(*MONTH).distinct(), "touched-months")
    touched = with_month(fact).join(months, list(MONTH), "left_semi").drop(*MONTH)
    publish_months(touched, path)
    return months


def publish_month_folders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact up to the stored watermark, then the later rows; report each month as read back."""
    raw = RawInputs.from_folder(spark, data_dir)
    fact, _ = write_and_read(FirstLoad.from_raw(raw.order_headers, raw.order_lines).fact_orders, "fact")
    later = star.after_watermark(F.col("order_date"), audits.read_watermark(raw.load_tracker)[0])
    path = scratch_path(spark, "published-fact")
    publish_months(fact.where(~later), path)
    months = publish_load(fact, fact.where(later), path)
    stored = spark.read.schema(with_month(fact).schema).parquet(path)
    totals = stored.groupBy(*MONTH).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
    replaced = F.coalesce("replaced", F.lit(False)).alias("replaced")
    return totals.join(months.withColumn("replaced", F.lit(True)), list(MONTH), "left").select(
        *MONTH, "lines", "revenue", replaced
    )


def live_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ranking view before and after a load; it is published once and follows the staging table."""
    raw = RawInputs.from_folder(spark, data_dir)
    wh = Warehouse(spark, scratch_path(spark, "live-ranking"))
    wh.create_tables()
    headers = star.batch_headers(raw.order_headers)
    later = star.after_watermark(F.col("order_date"), audits.read_watermark(raw.load_tracker)[0])
    loads.run_batch(loads.BatchCandidate(headers.where(~later), raw.order_lines, raw.sales_targets, wh))
    loads.store_staging(wh)
    view = loads.publish_ranking(wh)
    before, _ = write_and_read(spark.table(view), "ranking-before")
    loads.run_batch(loads.BatchCandidate(headers, raw.order_lines, raw.sales_targets, wh))
    loads.store_staging(wh)
    reads = [df.select(F.lit(state).alias("load_state"), "*") for state, df in (("before", before), ("after", spark.table(view)))]
    return reads[0].unionAll(reads[1])
