"""The most frequent keys of a counted table, few enough for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Hash groups from which keys are picked separately, so that no machine sorts or receives them all.
GROUPS = 256


def most_frequent(counts: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``counts`` (``key`` and its count ``n``), at most one more per hash group.

    Each group gives its own most frequent keys. Near the end of the list the
    choice can therefore differ from a sort of the whole table.
    """
    group = Window.partitionBy(F.pmod(F.xxhash64(key), F.lit(GROUPS))).orderBy(F.desc("n"), key)
    placed = counts.withColumn("place", F.row_number().over(group))
    return placed.filter(F.col("place") <= -(-most // GROUPS)).select(key, "n")
