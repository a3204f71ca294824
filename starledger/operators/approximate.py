"""Approximate statistics for very large facts, and a per-category revenue trend.

Approximate distinct counts use HyperLogLog++ (``approx_count_distinct``);
quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary whose
rank error is at most 1/accuracy of the group size). Both keep a small,
mergeable sketch per group in each task, so no group's values are ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators import reports
from starledger.operators.keys import broadcast_if_small
from starledger.operators.quality import DUPLICATE_RATE_WARN_ABOVE

# Relative standard deviation of distinct-count estimates.
DISTINCT_RSD = 0.01
# Tighter where the error of the count becomes an error of a rate near 0.
# The sketch has 2**18 registers: a relative standard deviation of about 0.002.
DUPLICATE_REGISTERS = 18
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_unique_customers(dates: DataFrame, fact: DataFrame) -> DataFrame:
    """Estimated distinct customers per (year, month) of the date dimension.

    Each task keeps one sketch per month; only sketches are shuffled.
    """
    return reports.facts_and_dates(dates, fact).groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("approx_customers"))


def approx_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-null line amounts per category."""
    valued = lines.where(F.col("amount").isNotNull())
    qs = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return valued.groupBy("category").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")).select(
        "category",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(lines: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Products (category, sub_category) holding at least ``min_share`` of all line rows.

    Each task first counts its own rows per product (map-side partial
    aggregation), so only one row per product per task is shuffled and the
    per-product counts are exact; only products above the share are kept.
    The default share sits between the 1% that must never be reported and
    the 2% that must always be.
    """
    per_product = lines.groupBy("category", "sub_category").agg(F.count(F.lit(1)).alias("est_lines"))
    total = lines.count()
    return per_product.where(F.col("est_lines") >= F.lit(total * min_share)).select(
        "category", "sub_category", F.col("est_lines").cast("bigint").alias("est_lines")
    )


def approx_duplicate_rate(fact: DataFrame) -> DataFrame:
    """Duplicate-rate warning with an approximate distinct count of order ids."""
    counts = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", DUPLICATE_REGISTERS)).alias("_unique"),
    )
    rate = F.coalesce(
        F.try_divide(
            F.greatest(F.col("total_rows") - F.col("_unique"), F.lit(0)).cast("double"), F.col("total_rows")
        ),
        F.lit(0.0),
    )
    return counts.select("total_rows", rate.alias("duplicate_rate"), (rate > DUPLICATE_RATE_WARN_ABOVE).alias("warn"))


def revenue_trend_forecast_by_key(fact: DataFrame, **kwargs) -> DataFrame:
    """:func:`revenue_trend_forecast` over a fact that carries each line's category."""
    return _trend_from_rows(fact.where(F.col("category").isNotNull()), **kwargs)


def revenue_trend_forecast(
    fact: DataFrame,
    products: DataFrame,
    first_year: int = 2015,
    months: int = 48,
    horizon: int = 3,
) -> DataFrame:
    """Least-squares monthly revenue trend per category and its next ``horizon`` months.

    Months are indexed t = 0..months-1 from January of ``first_year``; months
    without rows count as y = 0. Because zero months add nothing to the sums,
    the fit needs only per-category sums of y and t*y over rows inside the
    span, plus closed-form sums of t and t^2: no calendar grid is built.
    """
    categories = products.where(F.col("category").isNotNull()).select("product_id", "category")
    rows = fact.join(broadcast_if_small(categories), "product_id")
    return _trend_from_rows(rows, first_year, months, horizon)


def _trend_from_rows(rows: DataFrame, first_year: int = 2015, months: int = 48, horizon: int = 3) -> DataFrame:
    """Closed-form least-squares fit per category of rows (category, order_date, amount)."""
    t = (F.year("order_date") - first_year) * 12 + F.month("order_date") - 1
    inside = F.col("amount").isNotNull() & (t >= 0) & (t < months)
    y = F.when(inside, F.col("amount").cast("double")).otherwise(F.lit(0.0))
    sums = rows.groupBy("category").agg(F.sum(y).alias("sy"), F.sum(y * t).alias("sty"))
    n = float(months)
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(n * stt - st * st)
    intercept = (F.col("sy") - slope * F.lit(st)) / F.lit(n)
    steps = F.array(*[F.lit(months + i) for i in range(horizon)])
    fitted = sums.select("category", intercept.alias("a"), slope.alias("b")).withColumn("t", F.explode(steps))
    return fitted.select(
        "category",
        (F.lit(first_year) + F.floor(F.col("t") / 12)).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        (F.col("a") + F.col("b") * F.col("t")).alias("forecast"),
    )
