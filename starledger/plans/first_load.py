"""A first full load of the warehouse and the jobs that read it.

``FirstLoad`` builds the star from raw headers and lines as the first load
into an empty warehouse (watermark 1900-01-01): kept headers, loaded lines,
the three dimensions and the line-grain fact. Each part is built lazily and
once per ``FirstLoad``; dimensions are checkpointed as a side effect of
their deterministic numbering.

The module-level functions take ``(spark, data_dir)``, read the raw tables
of ``data_dir`` and return one result DataFrame each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starledger import schemas
from starledger.operators import quality, reports, staging, star
from starledger.operators.keys import lookup
from starledger.plans.inputs import RawInputs
from starledger.session import run_concurrently, scratch_path
from starledger.sources.feeds import MISSING_VALUES, read_csv
from starledger.sources.warehouse import Warehouse


@dataclass
class FirstLoad:
    """Star of a first full load over typed headers and raw lines.

    ``headers`` must already carry a parsed ``order_date``; use
    :meth:`from_raw` for raw header rows, which keeps those whose date parses
    strictly.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_raw(cls, headers: DataFrame, lines: DataFrame) -> "FirstLoad":
        return cls(star.batch_headers(headers, star.EPOCH_WATERMARK), lines)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "FirstLoad":
        raw = RawInputs.from_folder(spark, data_dir)
        return cls.from_raw(raw.order_headers, raw.order_lines)

    @cached_property
    def loaded_lines(self) -> DataFrame:
        return star.batch_lines(self.lines, self.headers)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.headers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(star.loaded_products(self.lines, self.headers))

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.headers)

    @cached_property
    def fact_orders(self) -> DataFrame:
        customers, products = run_concurrently(lambda: self.dim_customers, lambda: self.dim_products)
        return star.fact_orders(self.headers, self.lines, customers, products)

    @cached_property
    def stg_fact_orders(self) -> DataFrame:
        """The staging model: the line per order is picked on natural keys (the same line
        an id-based pick keeps, since ids follow natural-key order), and only the picked
        lines are given their ids."""
        picked = staging.stg_fact_orders_by_key(self.natural_fact)
        customers, products = run_concurrently(lambda: self.dim_customers, lambda: self.dim_products)
        keyed = lookup(picked, customers, star.CUSTOMER_KEY, "customer_id")
        return lookup(keyed, products, star.PRODUCT_KEY, "product_id").select(*star.FACT_COLUMNS)

    @cached_property
    def natural_fact(self) -> DataFrame:
        """The fact's rows with natural keys instead of surrogate ids.

        It has exactly the rows of ``fact_orders`` (each id stands one-to-one
        for its natural key), so reports that only group or count customers
        and products use it and skip building and joining the dimensions.
        """
        return star.header_line_pairs(self.headers, self.lines)


def orders_from_csv(spark: SparkSession, headers_path: str, lines_path: str) -> DataFrame:
    """Fact lines with natural keys from the raw CSV files, as delivered by other tools.

    Texts that stand for a missing value are null; line breaks, quotes and outer spaces survive.
    """
    headers, lines = (
        read_csv(spark, path, schema, missing=MISSING_VALUES, multi_line=True)
        for path, schema in ((headers_path, schemas.ORDER_HEADERS), (lines_path, schemas.ORDER_LINES))
    )
    return FirstLoad.from_raw(headers, lines).natural_fact.select(
        "order_id", "order_date", *star.CUSTOMER_KEY, *star.PRODUCT_KEY, "quantity", "amount", "profit"
    )


def dim_customers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension of a first full load, ids in natural-key order."""
    return FirstLoad.from_folder(spark, data_dir).dim_customers


def dim_products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension of a first full load, ids in natural-key order."""
    return FirstLoad.from_folder(spark, data_dir).dim_products


def dim_date_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of a first full load: distinct parsed order dates."""
    return FirstLoad.from_folder(spark, data_dir).dim_date


def fact_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-grain fact of a first full load."""
    return FirstLoad.from_folder(spark, data_dir).fact_orders


def stg_fact_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging model over the first-load fact, stored as a table (replacing any earlier one)."""
    models = Warehouse(spark, scratch_path(spark, "models"))
    return models.replace_report("stg_fact_orders", FirstLoad.from_folder(spark, data_dir).stg_fact_orders)


def top_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line ranked by amount, published as a view over the stored staging table.

    The ranking never reads ids, so the staging table is stored with natural keys here.
    """
    models = Warehouse(spark, scratch_path(spark, "ranking"))
    models.replace_report(
        "stg_fact_orders", staging.stg_fact_orders_by_key(FirstLoad.from_folder(spark, data_dir).natural_fact)
    )
    ranking = staging.RANKING_VIEW_SQL.format(table=models.catalog_name("stg_fact_orders"))
    return spark.table(models.publish_view("top_revenue", ranking))


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue report over the first-load star."""
    load = FirstLoad.from_folder(spark, data_dir)
    return reports.monthly_revenue(load.dim_date, reports.with_customer_key(load.natural_fact))


def daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue report over the first-load star."""
    load = FirstLoad.from_folder(spark, data_dir)
    return reports.daily_revenue(load.dim_date, reports.with_customer_key(load.natural_fact))


def top_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most profitable customers of the first-load star."""
    return reports.top_customers_by_key(FirstLoad.from_folder(spark, data_dir).natural_fact)


def customer_profit_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer ranked by total profit."""
    return reports.customer_profit_ranking_by_key(FirstLoad.from_folder(spark, data_dir).natural_fact)


def monthly_revenue_by_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per product category."""
    return reports.monthly_revenue_by_category_by_key(FirstLoad.from_folder(spark, data_dir).natural_fact)


def order_revenue_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order ranked by its total amount."""
    return reports.order_revenue_rank(FirstLoad.from_folder(spark, data_dir).natural_fact)


def target_vs_actual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per category against the calendar-read sales targets."""
    raw = RawInputs.from_folder(spark, data_dir)
    load = FirstLoad.from_raw(raw.order_headers, raw.order_lines)
    targets = star.fact_sales_targets_calendar(raw.sales_targets, star.modal_order_year(raw.order_headers))
    return reports.target_vs_actual_by_key(load.natural_fact, targets)


def null_measures_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_measures(FirstLoad.from_folder(spark, data_dir).natural_fact)


def duplicate_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rate(FirstLoad.from_folder(spark, data_dir).natural_fact)


def null_customers_check(spark: SparkSession, data_dir: str) -> DataFrame:
    # Members are the distinct natural keys; the check never reads their ids.
    load = FirstLoad.from_folder(spark, data_dir)
    return quality.null_customers(load.headers.select(*star.CUSTOMER_KEY).distinct())


def null_products_check(spark: SparkSession, data_dir: str) -> DataFrame:
    load = FirstLoad.from_folder(spark, data_dir)
    return quality.null_products(load.loaded_lines.select(*star.PRODUCT_KEY).distinct())


def orphan_products_check(spark: SparkSession, data_dir: str) -> DataFrame:
    load = FirstLoad.from_folder(spark, data_dir)
    return quality.orphan_products(load.fact_orders, load.dim_products)


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five warehouse checks over a first load, with the gate verdict."""
    # Ids stand one-to-one for natural keys, so the checks run on natural keys
    # and the dimensions are never numbered.
    load = FirstLoad.from_folder(spark, data_dir)
    return quality.quality_gate_by_key(
        load.natural_fact,
        load.headers.select(*star.CUSTOMER_KEY).distinct(),
        load.loaded_lines.select(*star.PRODUCT_KEY).distinct(),
    )


def model_tests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging model's seven declared tests."""
    return staging.model_tests(staging.stg_fact_orders_by_key(FirstLoad.from_folder(spark, data_dir).natural_fact))


def staging_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines dropped by the staging rules, by first broken rule."""
    return staging.staging_rejects(FirstLoad.from_folder(spark, data_dir).natural_fact)


def check_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared primary and unique keys of the first-load star tables."""
    load = FirstLoad.from_folder(spark, data_dir)
    return quality.check_keys(
        [
            ("dim_customers", "customer_id", load.dim_customers),
            ("dim_products", "product_id", load.dim_products),
            ("dim_date", "date", load.dim_date),
            ("fact_orders", "order_id", load.fact_orders),
        ]
    )


def check_type_bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension values longer than their declared lengths."""
    load = FirstLoad.from_folder(spark, data_dir)
    return quality.check_type_bounds(load.dim_customers, load.dim_products)


def check_foreign_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-load fact lines whose natural keys are not yet stored dimension members."""
    raw = RawInputs.from_folder(spark, data_dir)
    load = FirstLoad.from_raw(raw.order_headers, raw.order_lines)
    return quality.check_foreign_keys(load.natural_fact, raw.customer_keys, raw.product_keys)
