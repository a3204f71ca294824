"""Staging model over the fact and the line ranking built on it.

``stg_fact_orders`` filters on the business rules first and then keeps one
line per order id; the order matters, because an order whose earliest line
fails the rules keeps a later line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.numbering import number_rows

# Business rules of the staging model, as SQL predicates (a null result fails).
BUSINESS_RULES = {
    "amount_positive": "amount > 0",
    "profit_bound": "profit >= -amount * 2",
}

def staging_pick_order() -> list[Column]:
    """Order that picks the one kept line per order id."""
    return [
        F.col("order_date").asc_nulls_last(),
        F.col("amount").desc_nulls_last(),
        F.col("profit").desc_nulls_last(),
        F.col("quantity").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
    ]


def staging_pick_order_by_key() -> list[Column]:
    """:func:`staging_pick_order` for a fact carrying natural keys instead of ids.

    Surrogate ids are numbered in natural-key order with nulls first, so
    ordering by id equals ordering by the natural key with nulls first.
    """
    return [
        *staging_pick_order()[:4],
        *[F.col(c).asc_nulls_first() for c in ("category", "sub_category", "customer_name", "state", "city")],
    ]


def passes_business_rules() -> Column:
    """Non-null order id and date, ``amount > 0`` and ``profit >= -2 * amount`` (inclusive)."""
    return (
        F.col("order_id").isNotNull()
        & F.col("order_date").isNotNull()
        & F.coalesce(F.expr(BUSINESS_RULES["amount_positive"]), F.lit(False))
        & F.coalesce(F.expr(BUSINESS_RULES["profit_bound"]), F.lit(False))
    )


def stg_fact_orders(fact: DataFrame) -> DataFrame:
    """Fact rows passing the business rules, then the first line per order id.

    The per-order choice is a ``row_number`` window partitioned by order id;
    Spark plans it with a group limit that drops losing rows before the
    shuffle. All seven columns take part in the order, so the pick is
    deterministic even among repeated lines.
    """
    pick = Window.partitionBy("order_id").orderBy(*staging_pick_order())
    return (
        fact.where(passes_business_rules())
        .withColumn("_pick", F.row_number().over(pick))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def stg_fact_orders_by_key(fact: DataFrame) -> DataFrame:
    """:func:`stg_fact_orders` over a fact carrying natural keys; picks the same line per order."""
    pick = Window.partitionBy("order_id").orderBy(*staging_pick_order_by_key())
    return (
        fact.where(passes_business_rules())
        .withColumn("_pick", F.row_number().over(pick))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def top_revenue(staged: DataFrame) -> DataFrame:
    """Every staged row ranked 1..n by amount descending, ties by order id ascending."""
    ranked = number_rows(
        staged.select("order_id", "order_date", "amount"),
        [F.col("amount").desc_nulls_last(), F.col("order_id").asc_nulls_last()],
        "revenue_rank",
    )
    return ranked.select("order_date", "amount", "revenue_rank")


# Exact ranks computed on read, for a view that follows its staging table. Rows are
# counted per amount; running sums within bands of 100, within groups of 1,000 bands, and over
# those groups give the rows ranked above. Amounts have ten digits, so each sum covers at
# most 10,000 counts. Amounts of many rows are split by the start of the order id, so no task
# handles all rows. Counts are keyed by what is never null, so that Spark computes them once.
RANKING_VIEW_SQL = """
WITH staged AS (SELECT order_date, coalesce(amount, 0) AS amount, order_id FROM {table}),
amounts AS (SELECT amount, count(*) AS n FROM staged GROUP BY amount),
banded AS (SELECT coalesce(CAST(floor(amount / 100) AS BIGINT), 0) AS band, amount, n FROM amounts),
bands AS (SELECT coalesce(band DIV 1000, 0) AS span, band, sum(n) AS n FROM banded GROUP BY band),
spans AS (SELECT span, sum(n) AS n FROM bands GROUP BY span),
from_span AS (
  SELECT span, sum(n) AS n FROM (SELECT explode(sequence(0L, span)) AS span, n FROM spans) GROUP BY span
),
above_band AS (
  SELECT band, f.n - sum(b.n) OVER (PARTITION BY span ORDER BY band) AS above
  FROM bands b JOIN from_span f USING (span)
),
above_amount AS (
  SELECT amount, n, above + sum(n) OVER (PARTITION BY band ORDER BY amount DESC) - n AS above
  FROM banded JOIN above_band USING (band)
),
common AS (SELECT amount AS common_amount FROM amounts WHERE n > 10000),
keyed AS (
  SELECT /*+ BROADCAST(common) */ order_date, amount, order_id,
    CASE WHEN common_amount IS NULL THEN '' ELSE coalesce(left(order_id, 8), '') END AS series
  FROM staged LEFT JOIN common ON amount = common_amount
),
series AS (SELECT amount, series, count(*) AS n FROM keyed WHERE series > '' GROUP BY amount, series),
above_series AS (
  SELECT amount, series, above + sum(s.n) OVER (PARTITION BY amount ORDER BY series) - s.n AS above
  FROM series s JOIN above_amount USING (amount)
  UNION ALL
  SELECT amount, '', above FROM above_amount WHERE n <= 10000
)
SELECT order_date, amount,
  above + row_number() OVER (PARTITION BY amount, series ORDER BY order_id) AS revenue_rank
FROM keyed JOIN above_series USING (amount, series)
"""


# Staging rejection rules in the order a row is assigned to them.
REJECT_RULES = (
    ("null_order_id", "order_id IS NULL"),
    ("null_order_date", "order_date IS NULL"),
    ("amount_not_positive", "amount IS NULL OR amount <= 0"),
    ("profit_below_bound", "profit IS NULL OR profit < -2 * amount"),
)


def staging_rejects(fact: DataFrame) -> DataFrame:
    """Count fact rows dropped by the staging rules, by the first rule each breaks."""
    rule = F.lit(None).cast("string")
    for name, predicate in reversed(REJECT_RULES):
        rule = F.when(F.expr(predicate), F.lit(name)).otherwise(rule)
    return (
        fact.select(rule.alias("rule"))
        .where(F.col("rule").isNotNull())
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


# The seven declared tests of the staging model.
MODEL_TESTS = (
    "unique_order_id",
    "not_null_order_id",
    "not_null_order_date",
    "not_null_amount",
    "not_null_profit",
    "amount_positive",
    "profit_bound",
)


def model_tests(staged: DataFrame) -> DataFrame:
    """Run the staging model's declared tests; one row per test with its failing-row count.

    Uniqueness counts non-null order ids that occur more than once. An
    expression test fails only where it is false; a null result passes.
    """
    column_tests = [t for t in MODEL_TESTS if t != "unique_order_id"]
    counts = staged.agg(
        F.count_if(F.col("order_id").isNull()).alias("not_null_order_id"),
        F.count_if(F.col("order_date").isNull()).alias("not_null_order_date"),
        F.count_if(F.col("amount").isNull()).alias("not_null_amount"),
        F.count_if(F.col("profit").isNull()).alias("not_null_profit"),
        F.count_if(~F.expr(BUSINESS_RULES["amount_positive"])).alias("amount_positive"),
        F.count_if(~F.expr(BUSINESS_RULES["profit_bound"])).alias("profit_bound"),
    ).selectExpr(long_form(column_tests))
    repeated = (
        staged.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("unique_order_id"))
        .selectExpr(long_form(["unique_order_id"]))
    )
    return repeated.unionByName(counts).select(
        "test_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def long_form(columns: list[str], name: str = "test_name", value: str = "failures") -> str:
    """``stack`` expression turning one wide row of counts into (name, value) rows."""
    pairs = ", ".join(f"'{c}', {c}" for c in columns)
    return f"stack({len(columns)}, {pairs}) as ({name}, {value})"
