"""Data-quality checks on the star and the gate that decides whether a load may commit.

Each check is one aggregate over one table; the gate unions the five warehouse
checks into one report with a verdict. Three checks are critical (any
failure halts the load), two only warn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.keys import broadcast_if_small, null_safe_join
from starledger.schemas import DECLARED_LENGTHS

NULL_CUSTOMER_WARN_ABOVE = 50
DUPLICATE_RATE_WARN_ABOVE = 0.1


class QualityGateFailed(RuntimeError):
    """A critical data-quality check failed; later steps must not run."""


def _null_measure(df: DataFrame):
    return F.col("amount").isNull() | F.col("profit").isNull() | F.col("quantity").isNull()


def null_measures(fact: DataFrame) -> DataFrame:
    """Fact rows lacking amount, profit or quantity; critical above zero."""
    return fact.agg(F.count_if(_null_measure(fact)).alias("null_rows")).select(
        "null_rows", (F.col("null_rows") > 0).alias("failed")
    )


def duplicate_rate(fact: DataFrame) -> DataFrame:
    """(rows - distinct non-null order ids) / rows; warns above 10%, 0 for an empty fact."""
    counts = fact.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("order_id").alias("unique_orders")
    )
    rate = F.coalesce(
        F.try_divide((F.col("total_rows") - F.col("unique_orders")).cast("double"), F.col("total_rows")),
        F.lit(0.0),
    )
    return counts.select(
        "total_rows",
        "unique_orders",
        (F.col("total_rows") - F.col("unique_orders")).alias("duplicates"),
        rate.alias("duplicate_rate"),
        (rate > DUPLICATE_RATE_WARN_ABOVE).alias("warn"),
    )


def null_customers(customers: DataFrame) -> DataFrame:
    """Customer members without a name (an empty string is a name); warns above 50."""
    return customers.agg(F.count_if(F.col("customer_name").isNull()).alias("null_names")).select(
        "null_names", (F.col("null_names") > NULL_CUSTOMER_WARN_ABOVE).alias("warn")
    )


def null_products(products: DataFrame) -> DataFrame:
    """Product members lacking category or sub-category; critical above zero."""
    return products.agg(
        F.count_if(F.col("category").isNull() | F.col("sub_category").isNull()).alias("null_products")
    ).select("null_products", (F.col("null_products") > 0).alias("failed"))


def orphan_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose product id is null or names no product member; critical above zero."""
    orphans = fact.select("product_id").join(
        products.select("product_id").distinct(), "product_id", "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
        "orphan_rows", (F.col("orphan_rows") > 0).alias("failed")
    )


def _check_row(df: DataFrame, value: str, name: str, table: str, severity: str, threshold: float):
    return df.select(
        F.lit(name).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.lit(severity).alias("severity"),
        F.col(value).cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
    )


def _fact_check_totals(joined: DataFrame, null_measure, member_missing) -> DataFrame:
    totals = joined.agg(
        F.count_if(null_measure).alias("null_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.count_if(member_missing).alias("orphan_rows"),
    )
    rate = F.coalesce(
        F.try_divide((F.col("total_rows") - F.col("unique_orders")).cast("double"), F.col("total_rows")),
        F.lit(0.0),
    )
    return totals.select(
        F.col("null_rows").cast("double").alias("null_measures"),
        rate.alias("duplicate_rate"),
        F.col("orphan_rows").cast("double").alias("orphan_products"),
    )


def _fact_checks(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The three fact-side checks in one pass: null measures, duplicate rate, orphan products.

    The fact is read once; the product ids (one row per member) are joined
    on, broadcast only when their count is small.
    """
    members = broadcast_if_small(products.select(F.col("product_id").alias("_member")).distinct())
    joined = fact.join(members, F.col("product_id") == F.col("_member"), "left")
    return _fact_check_totals(joined, _null_measure(fact), F.col("_member").isNull())


def _fact_checks_by_key(fact: DataFrame, product_members: DataFrame) -> DataFrame:
    """:func:`_fact_checks` for a fact carrying product natural keys instead of ids.

    A line is an orphan exactly when its natural key has no member, which is
    when an id lookup would fail.
    """
    members = broadcast_if_small(
        product_members.select("category", "sub_category").distinct().withColumn("_member", F.lit(True))
    )
    joined = null_safe_join(fact, members, ("category", "sub_category"), "left")
    return _fact_check_totals(joined, _null_measure(fact), F.col("_member").isNull())


def _gate_report(fact_side: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    long = fact_side.selectExpr(
        "stack(3, 'null_measures', 'fact_orders', 'critical', null_measures, CAST(0 AS DOUBLE),"
        f" 'duplicate_rate', 'fact_orders', 'warning', duplicate_rate, CAST({DUPLICATE_RATE_WARN_ABOVE} AS DOUBLE),"
        " 'orphan_products', 'fact_orders', 'critical', orphan_products, CAST(0 AS DOUBLE))"
        " AS (check_name, table_name, severity, observed, threshold)"
    )
    report = long.unionByName(
        _check_row(
            null_customers(customers), "null_names", "null_customers", "dim_customers", "warning",
            NULL_CUSTOMER_WARN_ABOVE,
        )
    ).unionByName(
        _check_row(null_products(products), "null_products", "null_products", "dim_products", "critical", 0)
    )
    passed = F.col("observed") <= F.col("threshold")
    critical_ok = F.when(F.col("severity") == "critical", passed.cast("int")).otherwise(1)
    # Five rows: the gate verdict is a minimum over the whole (tiny) report.
    return report.withColumn("passed", passed).withColumn(
        "gate_passed", F.min(critical_ok).over(Window.partitionBy()) == 1
    )


def quality_gate(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The five warehouse checks, one row each, with a per-check and an overall verdict.

    ``passed`` is observed <= threshold; ``gate_passed`` (on every row) is
    true when every critical check passes. Warnings never fail the gate.
    """
    return _gate_report(_fact_checks(fact, products), customers, products)


def batch_gate(fact: DataFrame, products: DataFrame, new_customers: DataFrame, new_products: DataFrame) -> DataFrame:
    """:func:`quality_gate` over the rows that a load is about to commit.

    ``products`` are all members, stored and new, that its facts may refer to.
    """
    return _gate_report(_fact_checks(fact, products), new_customers, new_products)


def quality_gate_by_key(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`quality_gate` over a fact and members given by natural keys only (no ids)."""
    return _gate_report(_fact_checks_by_key(fact, products), customers, products)


def enforce_gate(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityGateFailed` unless the gate passed; return the collected report."""
    rows = report.collect()
    failed = [r["check_name"] for r in rows if r["severity"] == "critical" and not r["passed"]]
    if failed:
        raise QualityGateFailed(f"critical checks failed: {failed}")
    return report


def check_keys(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Null and duplicate counts of declared keys, given (table, column, DataFrame) triples.

    ``duplicate_count`` is rows - distinct non-null keys - null rows.
    """
    parts = []
    for table, column, df in tables:
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("_rows"),
                F.count_if(F.col(column).isNull()).alias("null_count"),
                F.count_distinct(column).alias("_distinct"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "null_count",
                (F.col("_rows") - F.col("_distinct") - F.col("null_count")).alias("duplicate_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", (F.col("null_count") == 0) & (F.col("duplicate_count") == 0))


def check_foreign_keys(
    pairs: DataFrame, customer_keys: DataFrame, product_keys: DataFrame
) -> DataFrame:
    """Fact rows whose customer or product natural key has no stored member.

    ``pairs`` holds the fact rows with their natural keys. A key with any
    null part is not checked. Rows are first counted per natural key, so the
    anti-join sees one row per distinct key instead of one per fact row.
    """

    def violations(reference: str, keys: Sequence[str], stored: DataFrame) -> DataFrame:
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        per_key = pairs.where(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        missing = per_key.join(stored.select(*keys).distinct(), list(keys), "left_anti")
        return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(reference).alias("reference"), "violations"
        )

    out = violations("customer", ("customer_name", "state", "city"), customer_keys).unionByName(
        violations("product", ("category", "sub_category"), product_keys)
    )
    return out.withColumn("passed", F.col("violations") == 0)


def check_type_bounds(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension values longer than their declared length in code points; nulls pass."""
    frames = {"dim_customers": customers, "dim_products": products}
    parts = []
    for table, column, limit in DECLARED_LENGTHS:
        parts.append(
            frames[table]
            .agg(F.count_if(F.char_length(column) > limit).alias("violations"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(limit).cast("int").alias("max_length"),
                "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)
