"""Append a DataFrame to a relational table through Spark's JDBC writer.

The append is plain: the table is created when absent, rows are inserted in
batches, and a retry inserts them again. Use the Parquet warehouse for
retry-safe loads; use this to publish results to a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_ROWS = 1000


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> None:
    """Append ``df`` to ``table`` at ``url`` in ``batch_rows``-row batches, creating it if absent."""
    writer = df.write.mode("append").option("batchsize", batch_rows)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.jdbc(url, table)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` back from ``url``."""
    return spark.read.jdbc(url, table, properties=properties or {})
