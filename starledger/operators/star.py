"""Star-schema builders: typed headers, batch selection, dimensions and facts.

Grain and matching rules:

* A header row is *kept* when its order date parses strictly and lies after
  the watermark. Repeated header rows stay repeated.
* A line belongs to a header when its order id is identical text (no
  trimming); a null order id matches nothing.
* ``fact_orders`` has one row per (kept header row, line) pair, so a repeated
  header multiplies its lines, and carries both surrogate keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import coerce_date, parse_date_lenient, parse_date_strict
from starledger.functions.labels import calendar_month_start, first_number
from starledger.operators.keys import assign_ids, broadcast_if_small, lookup, null_safe_join, unseen_members
from starledger.session import write_and_read

CUSTOMER_KEY = ("customer_name", "state", "city")
PRODUCT_KEY = ("category", "sub_category")
FACT_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "quantity", "amount", "profit")

# Watermark of an empty load tracker.
EPOCH_WATERMARK = dt.datetime(1900, 1, 1)
# Fill date used by mode imputation when no date parses at all.
DEFAULT_FILL_DATE = dt.date(2018, 1, 1)


def typed_headers(headers: DataFrame, parser=parse_date_strict) -> DataFrame:
    """Header rows with ``order_date`` parsed to a date and the raw text kept as ``order_date_text``.

    An ``order_date`` that arrives as a date passes unchanged and a timestamp
    loses its time of day; their text form is that of a cast to text.
    """
    renamed = headers.withColumnsRenamed({"order_date": "order_date_text"})
    text = F.col("order_date_text")
    dated = coerce_date(text, headers.schema["order_date"].dataType, parser)
    return renamed.withColumns({"order_date": dated, "order_date_text": text.cast("string")})


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal, independent of every time-zone setting.

    Built from text: a Python ``datetime`` literal would pass through the
    session time zone and could shift by hours.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def after_watermark(order_date: Column, watermark: dt.datetime | Column) -> Column:
    """True when a parsed date is strictly after the watermark (null dates are never after)."""
    mark = watermark if isinstance(watermark, Column) else ntz_literal(watermark)
    return order_date.cast("timestamp_ntz") > mark


def batch_headers(headers: DataFrame, watermark: dt.datetime | Column = EPOCH_WATERMARK) -> DataFrame:
    """Kept header rows: strictly parsed order date after ``watermark``, repeats kept.

    Columns: order_id, order_date (date), customer_name, state, city, landed_at.
    """
    typed = typed_headers(headers)
    return typed.where(after_watermark(F.col("order_date"), watermark)).select(
        "order_id", "order_date", *CUSTOMER_KEY, *[c for c in ("landed_at",) if c in headers.columns]
    )


def batch_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Line rows whose non-null order id equals some header's order id exactly (semi-join)."""
    ids = headers.where(F.col("order_id").isNotNull()).select("order_id")
    return lines.where(F.col("order_id").isNotNull()).join(ids, "order_id", "left_semi")


def loaded_products(lines: DataFrame, headers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct (category, sub_category) of :func:`batch_lines`; ``known`` members may be left out.

    The lines of one order in 512 show nearly all products. Only lines of the
    others are matched with every header, so neither feed is shuffled whole.
    """
    lines = lines.where(F.col("order_id").isNotNull()).select("order_id", *PRODUCT_KEY)
    some = headers.where(F.pmod(F.xxhash64("order_id"), F.lit(512)) == 0).select("order_id", F.lit(True).alias("loaded"))
    some, _ = write_and_read(some.where(F.col("order_id").isNotNull()), "some-orders")
    marked = lines.join(broadcast_if_small(some), "order_id", "left").groupBy(*PRODUCT_KEY)
    products, _ = write_and_read(marked.agg(F.coalesce(F.max("loaded"), F.lit(False)).alias("loaded")), "products")
    rest = products.where(~F.col("loaded")).select(*PRODUCT_KEY)
    if known is not None:
        rest = unseen_members(rest, known, PRODUCT_KEY)
    others = batch_lines(null_safe_join(lines, broadcast_if_small(rest), PRODUCT_KEY, "left_semi"), headers)
    return products.where("loaded").select(*PRODUCT_KEY).unionAll(others.select(*PRODUCT_KEY).distinct())


def dim_customers(headers: DataFrame, start: int = 1) -> DataFrame:
    """Distinct (customer_name, state, city) of ``headers`` numbered in natural-key order."""
    return assign_ids(headers.select(*CUSTOMER_KEY).distinct(), CUSTOMER_KEY, "customer_id", start)


def dim_products(lines: DataFrame, start: int = 1) -> DataFrame:
    """Distinct (category, sub_category) of ``lines`` numbered in natural-key order."""
    return assign_ids(lines.select(*PRODUCT_KEY).distinct(), PRODUCT_KEY, "product_id", start)


def dim_date(headers: DataFrame) -> DataFrame:
    """Distinct order dates of ``headers`` with their calendar year and month."""
    dates = headers.select(F.col("order_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return dates.select(
        "date", F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")
    )


def fact_orders(
    headers: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Line-grain fact: every (header row, line) pair with identical non-null order id.

    Both keys are resolved before the header-line join, so rows are shuffled
    with an id instead of its texts. Lines of other headers need no product
    member; the join drops them. Measures keep their nulls.
    """
    keyed_headers = lookup(
        headers.select("order_id", "order_date", *CUSTOMER_KEY).where(F.col("order_id").isNotNull()),
        customers,
        CUSTOMER_KEY,
        "customer_id",
    ).select("order_id", "order_date", "customer_id")
    # Headers and lines are the two largest inputs: always a shuffled
    # sort-merge join on order id, never a broadcast of either side (a small
    # compressed file can hide a large table).
    keyed_lines = lookup(
        lines.where(F.col("order_id").isNotNull()).select("order_id", "quantity", "amount", "profit", *PRODUCT_KEY),
        products,
        PRODUCT_KEY,
        "product_id",
    ).select("order_id", "product_id", "quantity", "amount", "profit")
    return keyed_headers.join(keyed_lines.hint("merge"), "order_id").select(*FACT_COLUMNS)


def header_line_pairs(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (header row, line row) pair with identical non-null order id, with natural keys.

    Columns: order_id, order_date, customer_name, state, city, quantity,
    amount, profit, category, sub_category. Same join strategy as
    :func:`fact_orders`.
    """
    h = headers.where(F.col("order_id").isNotNull()).select("order_id", "order_date", *CUSTOMER_KEY)
    l = (
        lines.where(F.col("order_id").isNotNull())
        .select("order_id", "quantity", "amount", "profit", *PRODUCT_KEY)
        .hint("merge")
    )
    return h.join(l, "order_id")


def mode_value(df: DataFrame, column: Column) -> object | None:
    """Most frequent non-null value of ``column`` over all rows; the smallest wins a tie.

    Returns one scalar to the driver.
    """
    row = df.select(column.alias("v")).where(F.col("v").isNotNull()).agg(
        F.mode("v", deterministic=True).alias("m")
    ).first()
    return None if row is None else row["m"]


def impute_mode_date(headers: DataFrame) -> DataFrame:
    """Leniently parsed dates with gaps filled by the most frequent parsed date.

    Columns: order_id, order_date_text, order_date, imputed, plus the other
    header columns. The fill value is the date on most rows (every row
    counting; earliest on a tie), or 2018-01-01 when nothing parses.
    """
    typed = typed_headers(headers, parse_date_lenient)
    fill = mode_value(typed, F.col("order_date")) or DEFAULT_FILL_DATE
    return typed.withColumns(
        {
            "imputed": F.col("order_date").isNull(),
            "order_date": F.coalesce(F.col("order_date"), F.lit(fill)),
        }
    )


def modal_order_year(headers: DataFrame) -> int | None:
    """Most frequent calendar year of strictly parsed header dates (smallest on a tie)."""
    return mode_value(typed_headers(headers), F.year("order_date"))


def fact_sales_targets(targets: DataFrame, year: int | None) -> DataFrame:
    """Historical target rule: month is the label's first number, year is the load's modal year."""
    month = first_number("month_label")
    return targets.select(
        month.alias("month"),
        F.lit(year).cast("int").alias("year"),
        "category",
        "target",
    )


def fact_sales_targets_calendar(targets: DataFrame, year: int | None) -> DataFrame:
    """Calendar target rule with the historical rule as a fallback.

    Recognised month labels give their own year and month; any other label
    takes the first number as month and ``year`` (the modal order year),
    both null when the label has no digit.
    """
    start = calendar_month_start("month_label")
    fallback_month = first_number("month_label")
    return targets.select(
        F.when(start.isNotNull(), F.year(start))
        .when(fallback_month.isNotNull(), F.lit(year))
        .cast("int")
        .alias("year"),
        F.coalesce(F.month(start), fallback_month).cast("int").alias("month"),
        "category",
        "target",
    )
