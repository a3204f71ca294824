"""Natural-key joins and surrogate-key assignment.

Natural keys are compared exactly and null-safely (a missing name is a value
of its own). Surrogate ids are assigned in ascending natural-key order (code
point order, nulls first), so ids never depend on file or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.numbering import known_row_count, number_rows, remember_row_count

# Dimensions with at most this many rows are broadcast to lookups; larger
# ones are joined by shuffle, with adaptive execution splitting hot keys.
# A session can set its own bound with this configuration key.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_ROWS_SETTING = "starledger.broadcast.maxRows"


def natural_order(keys: Sequence[str]) -> list[Column]:
    """Ascending code-point order with nulls first, the order surrogate ids follow."""
    return [F.col(k).asc_nulls_first() for k in keys]


def assign_ids(members: DataFrame, keys: Sequence[str], id_col: str, start: int = 1) -> DataFrame:
    """Number distinct natural-key members start, start+1, ... in natural-key order."""
    numbered = number_rows(members.select(*keys), natural_order(keys), id_col, start)
    return remember_row_count(numbered.select(id_col, *keys), known_row_count(numbered))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` comparing nulls as equal; the output keeps ``left``'s key columns.

    Spark plans ``<=>`` conditions as ordinary equi-join keys, so this is a
    hash or sort-merge join, never a nested loop.
    """
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def unseen_members(candidates: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct natural keys of ``candidates`` that ``stored`` does not hold (null-safe, exact)."""
    distinct = candidates.select(*keys).distinct()
    return null_safe_join(distinct, stored.select(*keys), keys, "left_anti")


def one_id_per_key(dim: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Members with one id per natural key (the smallest), so a lookup never multiplies rows.

    Stored dimensions should hold each natural key once; this makes lookups
    safe even when an earlier load stored a key twice.
    """
    return dim.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(id_col, *keys)


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count against ``max_rows``.

    A count known from building ``df`` is used when present; otherwise the
    rows are counted (at most ``max_rows + 1`` are read). Above the bound the
    plain DataFrame is returned and the join shuffles instead.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(BROADCAST_MAX_ROWS_SETTING, str(BROADCAST_MAX_ROWS)))
    n = known_row_count(df)
    if n is None:
        n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup(
    facts: DataFrame, dim: DataFrame, keys: Sequence[str], id_col: str, how: str = "left"
) -> DataFrame:
    """Attach ``dim``'s surrogate id to ``facts`` by null-safe natural-key match."""
    slim = remember_row_count(dim.select(id_col, *keys), known_row_count(dim))
    return null_safe_join(facts, broadcast_if_small(slim), keys, how)
