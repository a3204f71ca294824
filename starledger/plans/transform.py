"""The whole transform in memory: raw orders, lines and targets in, five linked star frames out.

Nothing is stored and no watermark applies. Order dates are read leniently, and
dates that can't be read take the most frequent one, so every header row counts.
Frames are linked by surrogate ids, numbered in natural-key order.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import star
from starledger.plans.inputs import RawInputs


@dataclass(frozen=True)
class StarFrames:
    """Three dimensions and two facts of one transform."""

    dim_customers: DataFrame
    dim_products: DataFrame
    dim_date: DataFrame
    fact_orders: DataFrame
    fact_sales_targets: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def order_lines(self) -> DataFrame:
        """Fact rows with the natural keys, year and month of the members they refer to."""
        dates = self.dim_date.withColumnRenamed("date", "order_date")
        linked = self.fact_orders.join(self.dim_customers, "customer_id").join(self.dim_products, "product_id")
        return linked.join(dates, "order_date").select(
            "order_id", "order_date", "year", "month", "customer_id", *star.CUSTOMER_KEY,
            "product_id", *star.PRODUCT_KEY, "quantity", "amount", "profit",
        )


def star_frames(raw: RawInputs) -> StarFrames:
    """Transform all rows of the raw tables. Without header rows, all frames are empty."""
    headers = star.impute_mode_date(raw.order_headers).select("order_id", "order_date", *star.CUSTOMER_KEY)
    lines, targets = raw.order_lines, raw.sales_targets
    if raw.order_headers.isEmpty():
        lines, targets = lines.limit(0), targets.limit(0)
    customers, products = star.dim_customers(headers), star.dim_products(lines)
    return StarFrames(
        customers,
        products,
        star.dim_date(headers),
        star.fact_orders(headers, lines, customers, products),
        star.fact_sales_targets(targets, star.mode_value(headers, F.year("order_date"))),
    )


def transformed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order lines of the transform, joined through the ids of its frames."""
    return star_frames(RawInputs.from_folder(spark, data_dir)).order_lines()
