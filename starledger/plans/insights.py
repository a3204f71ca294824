"""Reports on customers and baskets over a first full load of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import purchases, star
from starledger.operators.keys import lookup
from starledger.plans.first_load import FirstLoad
from starledger.session import write_and_read


def merge_customer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers that differ only in spelling, re-point their facts and report each customer left."""
    load = FirstLoad.from_folder(spark, data_dir)
    merges, _ = write_and_read(purchases.customer_merges(load.dim_customers), "customer-merges")
    fact, _ = write_and_read(purchases.repoint_customers(load.fact_orders, merges), "repointed-fact")
    return purchases.merged_customers(load.dim_customers, merges, fact)


def customer_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's new customers followed through later months."""
    return purchases.customer_retention(FirstLoad.from_folder(spark, data_dir).natural_fact)


def products_bought_together_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that share orders. Customers play no part, so their ids are not looked up."""
    load = FirstLoad.from_folder(spark, data_dir)
    items = load.natural_fact.select("order_id", *star.PRODUCT_KEY)
    keyed = lookup(items, load.dim_products, star.PRODUCT_KEY, "product_id")
    return purchases.bought_together(keyed, load.dim_products)
