"""What customers buy, when they come back, and which of them are the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.text import normalize_name
from starledger.operators.star import CUSTOMER_KEY

MONEY = "decimal(38,2)"


def customer_merges(customers: DataFrame) -> DataFrame:
    """``customer_id, kept_id`` of every member; spellings of one buyer keep the smallest id.

    Spellings are the same buyer if state and city are identical and names are
    equal after Unicode normalisation, trimming and lower-casing. A member
    without a name, state or city stays alone.
    """
    names = customers.select("customer_name").distinct().withColumn("norm_name", normalize_name("customer_name"))
    complete = customers.dropna(subset=list(CUSTOMER_KEY)).join(names, "customer_name")
    buyer = Window.partitionBy("norm_name", "state", "city")
    merged = complete.select("customer_id", F.min("customer_id").over(buyer).alias("kept_id")).where("customer_id != kept_id")
    return customers.select("customer_id").join(merged, "customer_id", "left").withColumn(
        "kept_id", F.coalesce("kept_id", "customer_id")
    )


def repoint_customers(fact: DataFrame, merges: DataFrame) -> DataFrame:
    """``fact`` with each merged customer's id replaced by the id kept. Only changed ids are joined."""
    changed = merges.where("customer_id != kept_id")
    joined = fact.join(changed, "customer_id", "left")
    return joined.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*fact.columns)


def merged_customers(customers: DataFrame, merges: DataFrame, fact: DataFrame) -> DataFrame:
    """Each customer left after merging, with its members, fact lines and profit; ``fact`` is re-pointed."""
    members = merges.groupBy(F.col("kept_id").alias("customer_id")).agg(F.count("*").alias("members"))
    sales = fact.groupBy("customer_id").agg(F.count("*").alias("lines"), F.sum("profit").cast(MONEY).alias("total_profit"))
    return customers.join(members, "customer_id").join(sales, "customer_id", "left").select(
        "customer_id", *CUSTOMER_KEY, "members", F.coalesce("lines", F.lit(0)).alias("lines"), "total_profit"
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each first month buy again in later months, and for how much.

    ``fact`` has natural customer keys. It is reduced to one row per customer and
    month before anything else; a hot customer is combined within each task.
    """
    month = F.trunc("order_date", "month").alias("month")
    monthly = fact.groupBy(*CUSTOMER_KEY, month).agg(F.sum("amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy(*CUSTOMER_KEY))
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    # Everyone is active in the first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return cohorts.select(
        "cohort_month", since.cast("int").alias("months_since"), size.alias("cohort_size"), "active_customers", "revenue"
    )


def bought_together(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products contained in the same orders, with how much more often than chance (lift).

    ``fact`` has ``order_id`` and ``product_id``. Orders with the same products are
    counted as one basket, so popular small orders cost one row. Pairs come from a
    join of basket items, whose adaptive skew handling splits very large baskets.
    """
    orders = fact.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    baskets = orders.groupBy("products").agg(F.count("*").alias("orders"), F.min("order_id").alias("basket"))
    items = baskets.select("basket", "orders", F.explode("products").alias("product"))
    others = items.select("basket", F.col("product").alias("other"))
    pairs = (
        items.join(others.hint("merge"), "basket").where("product < other")
        .groupBy(F.col("product").alias("product_a"), F.col("other").alias("product_b"))
        .agg(F.sum("orders").alias("orders_both"))
    )
    containing = items.groupBy("product").agg(F.sum("orders").alias("orders"))
    total = baskets.agg(F.sum("orders")).first()[0] or 0
    for side in "ab":
        named = products.join(containing, F.col("product_id") == F.col("product")).select(
            F.col("product_id").alias(f"product_{side}"),
            F.col("category").alias(f"category_{side}"),
            F.col("sub_category").alias(f"sub_category_{side}"),
            F.col("orders").alias(f"orders_{side}"),
        )
        pairs = pairs.join(named, f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "category_a", "sub_category_a", "product_b", "category_b", "sub_category_b",
        "orders_a", "orders_b", "orders_both", (F.col("orders_both") * F.lit(float(total)) / chance).alias("lift"),
    )
