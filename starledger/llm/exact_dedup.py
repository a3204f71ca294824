"""Exact de-duplication by radix partitioning from the first byte on.

Texts are split into groups by their leading bytes. A group with one text is
finished, and so is a group whose texts end inside the bytes compared: its
members are equal. Only the other groups go on to the next, longer run of
bytes. Equality is decided by the bytes themselves; no digest takes part.

Each level is two shuffles: one counts the groups (copies combine inside each
task first), one brings the counts back to the rows. Adaptive execution can
split the second when one group holds a large share of the rows.

Defined results: null text counts as empty text, and all empty texts are
copies of each other. Rows with a null id are considered smaller than all
others. Of rows that agree in text and id, the one stored last stays. An empty
table gives an empty result. Extra columns pass through under any name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.session import write_and_read

#: Bytes compared at the first level, and how much longer each next level looks.
FIRST_BYTES = 64
GROWTH = 8


def _split(pending: DataFrame, text_col: str, n_bytes: int, keep_rows: bool) -> DataFrame:
    """Group ``pending`` by its first ``n_bytes`` bytes; finished rows drop their text unless kept."""
    body = F.col("row").getField(text_col).cast("binary")
    keyed = pending.withColumns(
        {"head": F.substring(body, 1, n_bytes), "ended": F.coalesce(F.length(body), F.lit(0)) <= n_bytes}
    ).withColumn("head", F.coalesce("head", F.lit("").cast("binary")))
    groups = keyed.groupBy("head", "ended").agg(F.count("*").alias("group_size"), F.max("who").alias("last"))
    counted = keyed.join(groups, ["head", "ended"])
    done = F.col("ended") | (F.col("group_size") == 1)
    row = F.col("row") if keep_rows else F.when(~done, F.col("row"))
    return counted.select("who", "info", row.alias("row"), "group_size", "last", done.alias("done"))


def _groups(docs: DataFrame, id_col: str, text_col: str, info: list[Column], keep_rows: bool) -> DataFrame:
    """One row per document: ``who``, ``info``, ``row``, ``group_size`` and the group's ``last`` member."""
    pending = docs.select(
        # The stored position tells rows apart that agree in id and text.
        F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("position")).alias("who"),
        F.struct(F.lit(True).alias("present"), *info).alias("info"),
        F.struct("*" if keep_rows else text_col).alias("row"),
    )
    finished, n_bytes = [], FIRST_BYTES
    while True:
        level, _ = write_and_read(_split(pending, text_col, n_bytes, keep_rows), "radix")
        finished.append(level.filter("done"))
        pending = level.filter("not done").select("who", "info", "row")
        if pending.isEmpty():
            return reduce(DataFrame.unionAll, finished)
        n_bytes *= GROWTH


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays. ``text_sha256`` is a
    result only; it never decides equality.
    """
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("text_sha256")
    groups = _groups(docs, id_col, text_col, [digest], keep_rows=False)
    return groups.select(
        F.col("who.id").alias("doc_id"),
        F.col("last.id").alias("keep_id"),
        "group_size",
        (F.col("who.position") == F.col("last.position")).alias("kept"),
        F.col("info.text_sha256").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    groups = _groups(docs, id_col, text_col, [], keep_rows=True)
    return groups.filter(F.col("who.position") == F.col("last.position")).select("row.*")
