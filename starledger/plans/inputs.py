"""The raw inputs of one warehouse: two landing feeds, the target sheet and stored state.

``RawInputs.from_folder`` reads ``<folder>/<table>.parquet`` (or ``.csv``)
against fixed schemas. Reads are lazy; only the columns a job uses are
scanned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starledger import schemas
from starledger.sources.feeds import matching_files, read_feed

TABLE_SCHEMAS = {
    "order_headers": schemas.ORDER_HEADERS,
    "order_lines": schemas.ORDER_LINES,
    "sales_targets": schemas.SALES_TARGETS,
    "load_tracker": schemas.LOAD_TRACKER,
    "customer_keys": schemas.CUSTOMER_KEYS,
    "product_keys": schemas.PRODUCT_KEYS,
}


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """``<folder>/<name>.parquet``, or ``.csv`` when only a CSV file exists."""
    base = folder.rstrip("/")
    parquet, csv = f"{base}/{name}.parquet", f"{base}/{name}.csv"
    return csv if not matching_files(spark, parquet) and matching_files(spark, csv) else parquet


@dataclass
class RawInputs:
    """Lazily read raw inputs of one warehouse folder, or of explicitly named files.

    ``paths`` overrides the location of individual tables, for example
    ``{"order_headers": ".../List_of_Orders.csv"}``; a table with neither a
    path nor a folder reads as empty.
    """

    spark: SparkSession
    folder: str | None = None
    paths: dict[str, str] | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawInputs":
        return cls(spark, folder)

    @classmethod
    def from_paths(cls, spark: SparkSession, **paths: str) -> "RawInputs":
        """Inputs from named files: ``order_headers=..., order_lines=..., sales_targets=...``."""
        unknown = set(paths) - set(TABLE_SCHEMAS)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        return cls(spark, None, dict(paths))

    def table(self, name: str) -> DataFrame:
        if self.paths and name in self.paths:
            return read_feed(self.spark, self.paths[name], TABLE_SCHEMAS[name])
        if self.folder is None:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[name])
        return read_feed(self.spark, table_path(self.spark, self.folder, name), TABLE_SCHEMAS[name])

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def sales_targets(self) -> DataFrame:
        return self.table("sales_targets")

    @cached_property
    def load_tracker(self) -> DataFrame:
        return self.table("load_tracker")

    @cached_property
    def customer_keys(self) -> DataFrame:
        return self.table("customer_keys")

    @cached_property
    def product_keys(self) -> DataFrame:
        return self.table("product_keys")
