"""Dense, gapless row numbers over a global sort order, without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task. Instead rows are range-partitioned on the sort keys and sorted
within each partition, and each row is tagged in that same stage with
``monotonically_increasing_id`` (range-partition index in the upper bits,
position within the partition in the lower 33 bits). The tagged rows are
written once to the session's shared checkpoint folder, so the sampled range
boundaries and positions can never differ between evaluations or after a
lost executor. The per-partition row counts (one small row per partition)
give each partition its starting offset, which is applied as an array
literal: no join and no second shuffle.

The sort keys must form a total order (no two rows equal on all keys), or the
numbering among equal rows is arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.session import scratch_path

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_ROW_COUNT_ATTR = "_starledger_row_count"


def remember_row_count(df: DataFrame, n: int) -> DataFrame:
    """Attach a known exact row count to ``df`` (used to size-check broadcasts)."""
    setattr(df, _ROW_COUNT_ATTR, n)
    return df


def known_row_count(df: DataFrame) -> int | None:
    """The row count attached by :func:`remember_row_count`, if any."""
    return getattr(df, _ROW_COUNT_ATTR, None)


def number_rows(df: DataFrame, order: Sequence[Column], name: str, start: int = 1) -> DataFrame:
    """Return ``df`` with column ``name`` numbering rows start, start+1, ... in ``order``.

    The result reads a table written to the shared checkpoint folder, and
    carries its exact row count (see :func:`known_row_count`).
    """
    spark = df.sparkSession
    path = scratch_path(spark, "numbered")
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_sl_mid", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    stored = spark.read.parquet(path)
    part = F.shiftright("_sl_mid", _POSITION_BITS)
    counts = sorted(
        (r["p"], r["n"]) for r in stored.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets: dict[int, int] = {}
    total = 0
    for p, n in counts:
        offsets[p] = total
        total += n
    if offsets:
        table = F.array(*[F.lit(offsets.get(i, 0)) for i in range(max(offsets) + 1)])
        number = F.lit(start) + F.element_at(table, (part + 1).cast("int")) + F.col("_sl_mid").bitwiseAND(
            F.lit(_POSITION_MASK)
        )
    else:
        number = F.lit(None)
    numbered = stored.withColumn(name, number.cast("bigint")).drop("_sl_mid")
    return remember_row_count(numbered, total)
