"""Fixed-schema readers for the landing feeds and stored tables.

Headers are matched after trimming surrounding white space, raw CSV header
names ('Order ID', 'Sub-Category', ...) map to snake_case names, and each
required column must exist with its declared type. Reading Parquet keeps
predicate pushdown and column pruning; reading CSV takes every column as text
and casts by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger import schemas


# Texts that spreadsheets and statistics tools write for a missing value (exact, case-sensitive).
MISSING_VALUES = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


class SchemaMismatch(ValueError):
    """A feed lacks a required column or carries it with another type."""


def _clean_name(name: str) -> str:
    stripped = name.strip()
    return schemas.CSV_HEADER_NAMES.get(stripped, stripped)


def conform(df: DataFrame, schema: T.StructType, *, cast_text: bool = False) -> DataFrame:
    """Trim header names, map raw names, check columns and types, and select in schema order.

    With ``cast_text`` (CSV input), text columns are cast to the declared
    type with ``try_cast``; otherwise a type difference is an error.
    """
    renamed = df.toDF(*[_clean_name(c) for c in df.columns])
    fields = {f.name: f for f in renamed.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in fields]
    if missing:
        raise SchemaMismatch(f"missing columns: {missing}")
    out = []
    for f in schema.fields:
        have = fields[f.name].dataType
        if have == f.dataType:
            out.append(F.col(f.name))
        elif cast_text and isinstance(have, T.StringType):
            out.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            raise SchemaMismatch(
                f"column {f.name!r} has type {have.simpleString()}, expected {f.dataType.simpleString()}"
            )
    return renamed.select(*out)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema)


def conform_csv(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform CSV text columns, matched by name; without ``landed_at``, files land when they were written."""
    names = {_clean_name(c) for c in raw.columns}
    if "landed_at" in schema.fieldNames() and "landed_at" not in names:
        raw = raw.select("*", F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"))
    return conform(raw, schema, cast_text=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    missing: tuple[str, ...] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file with a header row, every value as text, and conform it to ``schema``.

    Only the literal empty field is read as null, and fields equal to one of
    ``missing``; by default tokens such as 'NA' stay text, so blank handling is
    decided by the cleaning rules, not the reader. With ``multi_line``, fields may
    hold line breaks; Spark then can't split a file, so deliver several.
    A feed without a ``landed_at`` column gets the file's modification time.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .csv(path)
    )
    if missing:
        texts = {f"`{c}`" for c in raw.columns}
        raw = raw.select("*", "_metadata").withColumns(
            {c.strip("`"): F.when(~F.col(c).isin(*missing), F.col(c)) for c in texts}
        )
    return conform_csv(raw, schema)


def matching_files(spark: SparkSession, pattern: str) -> list[tuple[str, bool]]:
    """Paths that match ``pattern`` on whatever file system it names, and whether each is a file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [(status.getPath().toString(), status.isFile()) for status in found or []]


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder on whatever file system it names; only for folders that the same run made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a feed by file type: ``.csv`` as CSV, anything else as Parquet."""
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, schema)
    return read_parquet(spark, path, schema)
