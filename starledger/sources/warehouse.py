"""Parquet warehouse with batch-partitioned star tables and an append-only load tracker.

Layout under ``root``::

    <table>/batch_id=<n>/part-*.parquet     star tables, one folder per load
    load_tracker/batch_id=<n>/part-*.parquet one row per committed load
    reports/<name>/                          rebuilt models and reports

A load writes each star table's ``batch_id=<n>`` folder with mode
``overwrite`` (so a retry replaces any leftovers, even with zero rows) and
then writes its tracker row last. The tracker row is the commit: readers use
only batches up to the largest committed ``batch_id``, so a load that
stopped half-way is invisible until it is rerun. There is one writer at a
time; Parquet gives no multi-table transaction.
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger import schemas
from starledger.sources.feeds import matching_files

STAR_TABLES = {
    "dim_customers": schemas.DIM_CUSTOMERS,
    "dim_products": schemas.DIM_PRODUCTS,
    "dim_date": schemas.DIM_DATE,
    "fact_orders": schemas.FACT_ORDERS,
    "fact_sales_targets": schemas.FACT_SALES_TARGETS,
}
TRACKER = "load_tracker"
# Dimension members from earlier systems, and rows that loads set aside.
ADOPTED = "adopted"
QUARANTINE = "quarantine"
REBUILT_TABLES = ("dim_date", "fact_orders", "fact_sales_targets")
REPORT_COMMENT = "Refreshed after ETL load"


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


@dataclass
class Warehouse:
    """A warehouse rooted at ``root`` (any Hadoop-compatible path)."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _fs_path(self, table: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _exists(self, table: str) -> bool:
        fs, path = self._fs_path(table)
        return fs.exists(path)

    def create_tables(self) -> None:
        """Create every missing star table and the tracker as an empty folder (idempotent).

        Tables are always read with their fixed schemas, so an empty folder is
        an empty table; creating it needs no Spark job.
        """
        for table in [*STAR_TABLES, TRACKER]:
            fs, path = self._fs_path(table)
            if not fs.exists(path):
                fs.mkdirs(path)

    def _read_partitioned(self, table: str, schema: T.StructType) -> DataFrame:
        if not self._exists(table):
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path(table))
            .parquet(self.path(table))
        )

    def tracker(self) -> DataFrame:
        """Every committed tracker row."""
        return self._read_partitioned(TRACKER, schemas.LOAD_TRACKER)

    def last_committed_batch(self) -> int:
        row = self.tracker().agg(F.max("batch_id").alias("b")).first()
        return int(row["b"] or 0)

    def _adopted(self, table: str) -> DataFrame | None:
        """Members taken over from earlier systems; no load writes to their folder."""
        name = f"{ADOPTED}/{table}"
        return self._read_partitioned(name, _with_batch(STAR_TABLES[table])) if self._exists(name) else None

    def uncommitted(self, table: str) -> DataFrame:
        """All stored rows of ``table`` including those of a load that never committed."""
        rows, adopted = self._read_partitioned(table, _with_batch(STAR_TABLES[table])), self._adopted(table)
        return rows if adopted is None else adopted.unionByName(rows)

    def _rebuilt_at(self, last: int) -> int:
        """The last committed batch that replaced the history, or 0."""
        schema = T.StructType([schemas.LOAD_TRACKER["batch_id"], T.StructField("replaces_history", T.BooleanType())])
        rebuilds = self._read_partitioned(TRACKER, schema).where("replaces_history").where(F.col("batch_id") <= last)
        return rebuilds.agg(F.max("batch_id").alias("b")).first()["b"] or 0

    def table(self, table: str, upto_batch: int | None = None) -> DataFrame:
        """Adopted members and committed rows of a star table.

        Committed are the batches up to the last one with a tracker row. Of
        tables that a rebuild replaces, rows older than the rebuild are left out.
        """
        last = self.last_committed_batch() if upto_batch is None else upto_batch
        rows = self._read_partitioned(table, _with_batch(STAR_TABLES[table]))
        rows = rows.where(F.col("batch_id") <= F.lit(last))
        if table in REBUILT_TABLES:
            return rows.where(F.col("batch_id") >= F.lit(self._rebuilt_at(last)))
        adopted = self._adopted(table)
        return rows if adopted is None else adopted.unionByName(rows)

    def write_batch(self, table: str, df: DataFrame, batch_id: int) -> int:
        """Replace ``table``'s folder for ``batch_id`` with ``df``; return the rows stored."""
        target = f"{self.path(table)}/batch_id={batch_id}"
        written = Observation(f"{table}_{batch_id}")
        rows = df.select(*[f.name for f in STAR_TABLES[table].fields]).observe(written, F.count(F.lit(1)).alias("n"))
        rows.write.mode("overwrite").parquet(target)
        return int(written.get["n"])

    def set_aside(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Replace the quarantine folder of ``batch_id`` with ``df``; return the stored rows."""
        target = f"{self.path(QUARANTINE)}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def commit(self, batch_id: int, last_load_date: dt.datetime, replaces_history: bool = False) -> None:
        """Write the tracker row of ``batch_id``; this makes the batch visible to readers.

        With ``replaces_history``, it also hides all earlier facts, dates and targets. Both
        happen in one row, so a rebuild that stops before it leaves no trace.
        """
        row = self.spark.createDataFrame(
            [(last_load_date, replaces_history)], "last_load_date timestamp_ntz, replaces_history boolean"
        )
        row.write.mode("overwrite").parquet(f"{self.path(TRACKER)}/batch_id={batch_id}")

    def seed(
        self,
        tracker: DataFrame | None = None,
        customer_keys: DataFrame | None = None,
        product_keys: DataFrame | None = None,
    ) -> None:
        """Adopt stored state (tracker rows and dimension members) from earlier loads."""
        if customer_keys is not None:
            customer_keys.select(*[f.name for f in schemas.DIM_CUSTOMERS.fields], "batch_id").write.mode(
                "overwrite"
            ).parquet(self.path(f"{ADOPTED}/dim_customers"))
        if product_keys is not None:
            product_keys.select(*[f.name for f in schemas.DIM_PRODUCTS.fields], "batch_id").write.mode(
                "overwrite"
            ).parquet(self.path(f"{ADOPTED}/dim_products"))
        if tracker is not None:
            tracker.groupBy("batch_id").agg(F.max("last_load_date").alias("last_load_date")).write.mode(
                "overwrite"
            ).partitionBy("batch_id").parquet(self.path(TRACKER))
        self.create_tables()

    def report_path(self, name: str) -> str:
        return self.path(f"reports/{name}")

    def catalog_name(self, name: str) -> str:
        """Session-catalog name of a report table of this warehouse."""
        root = self.root.rstrip("/")
        token = re.sub(r"[^0-9a-zA-Z]", "_", root.rsplit("/", 1)[-1])[-40:]
        # Warehouses may share the last part of their paths.
        token = f"{token}_{zlib.crc32(root.encode()):08x}"
        return f"starledger_{token}_{name}".lower()

    def replace_report(self, name: str, df: DataFrame, comment: str | None = None) -> DataFrame:
        """Overwrite a stored report, register it in the session catalog, attach ``comment``."""
        path = self.report_path(name)
        df.write.mode("overwrite").parquet(path)
        table = self.catalog_name(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.catalog.createTable(table, path=path, source="parquet")
        if comment is not None:
            escaped = comment.replace("'", "\\'")
            self.spark.sql(f"COMMENT ON TABLE {table} IS '{escaped}'")
        return self.spark.table(table)

    def publish_view(self, name: str, sql: str) -> str:
        """Create or replace a catalog view and return its name.

        The query text is kept and evaluated on each read, so the view follows the
        tables it names even when they are replaced.
        """
        view = self.catalog_name(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql}")
        return view

    def merge_table(self, name: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Store ``merge(stored rows)`` as the next version of table ``name`` and return it.

        ``merge`` gets None at first. A version counts once it is complete, so a merge that
        stops half-way leaves the last one in place. Earlier versions are kept.
        """
        complete = matching_files(self.spark, f"{self.report_path(name)}/version=*/_SUCCESS")
        written = matching_files(self.spark, f"{self.report_path(name)}/version=*")
        number = lambda path: int(path.partition("/version=")[2].partition("/")[0])
        last = max((number(path) for path, _ in complete), default=None)
        stored = None if last is None else self.spark.read.parquet(f"{self.report_path(name)}/version={last}")
        target = f"{self.report_path(name)}/version={max((number(path) for path, _ in written), default=0) + 1}"
        merge(stored).write.parquet(target)
        return self.spark.read.parquet(target)

    def create_snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as report ``name`` unless it already exists; return what is stored.

        The snapshot stays as first written (stale) until :meth:`replace_report`
        refreshes it.
        """
        df.write.mode("ignore").parquet(self.report_path(name))
        return self.spark.read.parquet(self.report_path(name))

    def table_comment(self, name: str) -> str | None:
        return self.spark.catalog.getTable(self.catalog_name(name)).description
