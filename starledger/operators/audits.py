"""Audits of the raw landing feeds: date texts, orphans, re-deliveries and late data.

Text-level reports aggregate by the raw text first and parse only the
distinct values, so the parsers run once per distinct text rather than once
per row. Per-key reports aggregate each feed before joining the other, so
joins see one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.dates import parse_date_lenient, parse_date_strict
from starledger.functions.labels import calendar_month_start, first_number
from starledger.functions.text import normalize_blanks, normalize_name, strip_white_space
from starledger.operators.keys import broadcast_if_small
from starledger.operators.star import CUSTOMER_KEY, EPOCH_WATERMARK, after_watermark, ntz_literal, typed_headers

HEADER_RECORD = ("order_id", "order_date", "customer_name", "state", "city")


def _date_texts(headers: DataFrame, keep_null: bool) -> DataFrame:
    texts = headers.groupBy(F.col("order_date").alias("order_date_text")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return texts if keep_null else texts.where(F.col("order_date_text").isNotNull())


def strict_date_texts(headers: DataFrame) -> DataFrame:
    """Each distinct non-null order-date text with its strict date."""
    return _date_texts(headers, False).select(
        "order_date_text", parse_date_strict("order_date_text").alias("order_date")
    )


def lenient_date_texts(headers: DataFrame) -> DataFrame:
    """Each distinct non-null order-date text with its lenient date."""
    return _date_texts(headers, False).select(
        "order_date_text", parse_date_lenient("order_date_text").alias("order_date")
    )


def blank_normalized_texts(headers: DataFrame) -> DataFrame:
    """Each distinct order-date value (null included) with its blank-normalised text."""
    return _date_texts(headers, True).select("order_date_text", normalize_blanks("order_date_text").alias("cleaned"))


def unparsed_dates_report(headers: DataFrame) -> DataFrame:
    """Date texts the strict parser rejects, with rows lost and the lenient rescue, if any."""
    texts = _date_texts(headers, True)
    return texts.where(parse_date_strict("order_date_text").isNull()).select(
        "order_date_text", "row_count", parse_date_lenient("order_date_text").alias("lenient_date")
    )


def header_status(headers: DataFrame) -> DataFrame:
    """Every header row with its strict date and a load status: ok, no_order_id or bad_date."""
    parsed = parse_date_strict("order_date")
    status = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("parsed_date").isNull(), "bad_date")
        .otherwise("ok")
    )
    return headers.select(
        "order_id",
        F.col("order_date").alias("order_date_text"),
        parsed.alias("parsed_date"),
        "customer_name",
        "state",
        "city",
        "landed_at",
    ).withColumn("status", status)


def line_status(lines: DataFrame) -> DataFrame:
    """Every line row with a status: no_order_id, null_measure or ok."""
    status = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(
            F.col("amount").isNull() | F.col("profit").isNull() | F.col("quantity").isNull(),
            "null_measure",
        )
        .otherwise("ok")
    )
    return lines.withColumn("status", status)


def _day_after(watermark: Column) -> Column:
    """Midnight of the day after the watermark's date."""
    return F.date_add(F.to_date(watermark), 1).cast("timestamp_ntz")


def late_order_report(headers: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Header rows the strict watermark skips although they landed after the last load."""
    mark = ntz_literal(watermark or EPOCH_WATERMARK)
    parsed = parse_date_strict("order_date")
    skipped = headers.select("order_id", parsed.alias("d"), "landed_at").where(
        (F.col("d") <= F.to_date(mark)) & (F.col("landed_at") >= _day_after(mark))
    )
    return skipped.agg(
        F.count(F.lit(1)).alias("skipped_rows"),
        F.count_distinct("order_id").alias("skipped_orders"),
        F.min("d").alias("earliest_date"),
        F.max("d").alias("latest_date"),
    )


def late_lines_report(
    headers: DataFrame, lines: DataFrame, watermark: dt.datetime | None
) -> DataFrame:
    """Lines that landed after their order was loaded, per order id."""
    mark = ntz_literal(watermark or EPOCH_WATERMARK)
    loaded = (
        headers.where(F.col("order_id").isNotNull() & (parse_date_strict("order_date") <= F.to_date(mark)))
        .select("order_id")
        .distinct()
    )
    late = lines.where(F.col("order_id").isNotNull() & (F.col("landed_at") >= _day_after(mark)))
    per_order = late.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("late_amount"),
    )
    return per_order.join(loaded, "order_id", "left_semi")


def orphan_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Line order ids (null as one group) that match no header row's order id."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount_total"),
    )
    header_ids = headers.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return per_order.join(header_ids, "order_id", "left_anti")


def headers_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-null header order ids that no line row carries."""
    per_order = (
        headers.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("header_rows"), F.min("landed_at").alias("first_landed_at"))
    )
    line_ids = lines.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return per_order.join(line_ids, "order_id", "left_anti")


def conflicting_headers(headers: DataFrame) -> DataFrame:
    """Order ids delivered more than once, with how many distinct versions they came in."""
    version = F.struct("order_date", "customer_name", "state", "city")
    return (
        headers.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(version).alias("versions"))
        .where(F.col("records") > 1)
    )


def current_order_headers(headers: DataFrame) -> DataFrame:
    """One current record per order id: the latest landed, ties broken by the record text."""
    latest = Window.partitionBy("order_id").orderBy(
        F.col("landed_at").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("order_date", "customer_name", "state", "city")],
    )
    return (
        headers.where(F.col("order_id").isNotNull())
        .withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select(*HEADER_RECORD, "landed_at")
    )


def merge_current_headers(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert header records into a current-headers table keyed by order id.

    The stored current records and the incoming ones compete under the same
    rule as :func:`current_order_headers`, so merging a table into itself, or
    merging an older copy of a record, changes nothing.
    """
    records = incoming.select(*HEADER_RECORD, "landed_at")
    if current is not None:
        records = current.select(*HEADER_RECORD, "landed_at").unionByName(records)
    return current_order_headers(records)


def dedupe_header_records(headers: DataFrame) -> DataFrame:
    """Distinct header records (nulls equal) with their copy count and first landing time."""
    return headers.groupBy(*HEADER_RECORD).agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed_at")
    )


def customer_name_variants(headers: DataFrame) -> DataFrame:
    """Buyers spelled several ways in one (state, city), grouped by their normalised name.

    Rows are first counted per exact (name, state, city); the Unicode
    normalisation then runs once per distinct spelling, not per row.
    """
    spellings = (
        headers.where(
            F.col("customer_name").isNotNull() & F.col("state").isNotNull() & F.col("city").isNotNull()
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    names = spellings.select("customer_name").distinct()
    normalized = names.withColumn("norm_name", normalize_name("customer_name"))
    return (
        spellings.join(normalized, "customer_name")
        .groupBy("norm_name", "state", "city")
        .agg(
            F.count_distinct("customer_name").alias("spellings"),
            F.sum("_rows").cast("bigint").alias("header_rows"),
        )
        .where(F.col("spellings") >= 2)
    )


def product_spelling_variants(lines: DataFrame) -> DataFrame:
    """Products whose category or sub-category arrives spelled several ways.

    The exact (category, sub_category) key splits 'Apparel', 'apparel' and
    'Apparel ' into separate product members. Lines are counted per exact
    spelling first; spellings are then grouped by their text with surrounding
    white space removed and letters lower-cased. One row per normalised
    product with at least two raw spellings: how many spellings and lines.
    """
    per_spelling = (
        lines.where(F.col("category").isNotNull() & F.col("sub_category").isNotNull())
        .groupBy("category", "sub_category")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        per_spelling.groupBy(
            F.lower(strip_white_space("category")).alias("norm_category"),
            F.lower(strip_white_space("sub_category")).alias("norm_sub_category"),
        )
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_lines").cast("bigint").alias("lines"))
        .where(F.col("spellings") >= 2)
    )


def tracker_state(tracker: DataFrame) -> DataFrame:
    """One row: high-water mark (1900-01-01 when empty), last and next batch id."""
    return tracker.agg(
        F.coalesce(F.max("last_load_date"), ntz_literal(EPOCH_WATERMARK)).alias("last_load_date"),
        F.coalesce(F.max("batch_id"), F.lit(0).cast("bigint")).alias("last_batch_id"),
    ).withColumn("next_batch_id", F.col("last_batch_id") + 1)


def read_watermark(tracker: DataFrame) -> tuple[dt.datetime, int]:
    """The high-water mark and the last committed batch id, as driver-side scalars."""
    row = tracker_state(tracker).first()
    return row["last_load_date"], int(row["last_batch_id"])


def new_data_probe(headers: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Whether and how many header rows lie past the watermark; reads only, changes nothing."""
    new = headers.select("order_id", parse_date_strict("order_date").alias("d")).where(
        after_watermark(F.col("d"), watermark)
    )
    return new.agg(
        F.count(F.lit(1)).alias("new_rows"), F.count_distinct("order_id").alias("new_orders")
    ).select(
        (F.col("new_rows") > 0).alias("has_new"),
        "new_rows",
        "new_orders",
        ntz_literal(watermark).alias("watermark"),
    )


def incremental_extract(headers: DataFrame, lines: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Header rows strictly after the watermark with typed dates and their line counts.

    Line counts come from lines aggregated per order id and semi-joined to
    the extracted order ids, so the header side is never multiplied.
    """
    batch = typed_headers(headers).select("order_id", "order_date", *CUSTOMER_KEY).where(
        after_watermark(F.col("order_date"), watermark)
    )
    ids = batch.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    counts = (
        lines.where(F.col("order_id").isNotNull())
        .join(ids, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return batch.join(counts, "order_id", "left").select(
        "order_id", "order_date", *CUSTOMER_KEY, F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")
    )


def watermark_history(tracker: DataFrame, headers: DataFrame) -> DataFrame:
    """Each committed batch with its mark, the previous mark and the header rows in between.

    Header rows are first counted per parsed date (at most one row per
    calendar day), and only that table meets the tracker's windows (a range
    join, broadcast when the per-date table is small).
    """
    batches = tracker.groupBy("batch_id").agg(F.max("last_load_date").alias("last_load_date"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = batches.withColumn(
        "previous_mark",
        F.coalesce(F.max("last_load_date").over(earlier), ntz_literal(EPOCH_WATERMARK)),
    )
    per_date = (
        headers.select(parse_date_strict("order_date").alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_window = (F.col("d").cast("timestamp_ntz") > F.col("previous_mark")) & (
        F.col("d").cast("timestamp_ntz") <= F.col("last_load_date")
    )
    counted = marks.join(broadcast_if_small(per_date), in_window, "left").groupBy(
        "batch_id", "last_load_date", "previous_mark"
    ).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("window_rows"))
    return counted


def _landing_day_counts(headers: DataFrame) -> DataFrame:
    """Header rows with a strict date counted per (landing day, order date)."""
    return (
        headers.select(F.to_date("landed_at").alias("landing_date"), parse_date_strict("order_date").alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("landing_date", "d")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def late_arrivals_by_landing_day(headers: DataFrame) -> DataFrame:
    """Per landing day, parsed rows whose date is not after the latest date seen on earlier days.

    Works on header rows counted per (landing day, order date), which is
    bounded by days x dates; the running maximum runs over one row per day.
    """
    cells = _landing_day_counts(headers)
    days = cells.groupBy("landing_date").agg(F.max("d").alias("_day_max"), F.sum("n").alias("parsed_rows"))
    before = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_seen_before", F.max("_day_max").over(before)).withColumn(
        "max_seen", F.max("_day_max").over(upto)
    )
    late = (
        cells.join(days.select("landing_date", "_seen_before"), "landing_date")
        .where(F.col("d") <= F.col("_seen_before"))
        .groupBy("landing_date")
        .agg(F.sum("n").alias("late_rows"))
    )
    return days.join(late, "landing_date", "left").select(
        "landing_date",
        F.col("parsed_rows").cast("bigint").alias("parsed_rows"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
        "max_seen",
    )


def landing_days(typed: DataFrame) -> DataFrame:
    """Per landing day of typed headers, the high-water marks before and after its load.

    ``typed`` has ``landing_date`` and the parsed date ``d``. A batch is exactly
    the day's rows above the previous mark, and the mark moves to the batch
    maximum, so the mark after a day is the running maximum of parsed dates
    landed up to it: one row per day and no loop.
    """
    days = typed.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("headers_landed"), F.max("d").alias("_day_max")
    )
    epoch = F.lit(EPOCH_WATERMARK.date())
    before = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn(
        "_mark_before", F.greatest(epoch, F.coalesce(F.max("_day_max").over(before), epoch))
    ).withColumn("watermark_after", F.greatest(epoch, F.coalesce(F.max("_day_max").over(upto), epoch)))


def replay_daily_loads(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Replay the strict daily incremental load over every landing day, in order.

    Loaded lines are (batch header, line landed on or before the header's day) pairs.
    """
    typed = headers.select(
        "order_id",
        F.to_date("landed_at").alias("landing_date"),
        parse_date_strict("order_date").alias("d"),
    )
    days = landing_days(typed)
    marks = days.select("landing_date", "_mark_before")
    loaded = typed.join(broadcast_if_small(marks), "landing_date").where(F.col("d") > F.col("_mark_before"))
    headers_loaded = loaded.groupBy("landing_date").agg(F.count(F.lit(1)).alias("headers_loaded"))
    batch_orders = (
        loaded.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "landing_date")
        .agg(F.count(F.lit(1)).alias("_h"))
    )
    line_days = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id", F.to_date("landed_at").alias("_line_day"))
        .agg(F.count(F.lit(1)).alias("_l"))
    )
    pairs = (
        batch_orders.join(line_days, "order_id")
        .where(F.col("_line_day") <= F.col("landing_date"))
        .groupBy("landing_date")
        .agg(F.sum(F.col("_h") * F.col("_l")).alias("lines_loaded"))
    )
    return (
        days.join(headers_loaded, "landing_date", "left")
        .join(pairs, "landing_date", "left")
        .select(
            "landing_date",
            F.col("headers_landed").cast("bigint"),
            F.coalesce("headers_loaded", F.lit(0)).cast("bigint").alias("headers_loaded"),
            F.coalesce("lines_loaded", F.lit(0)).cast("bigint").alias("lines_loaded"),
            "watermark_after",
        )
    )


def target_label_parse(targets: DataFrame) -> DataFrame:
    """Each distinct month label (null included) with both readings and its row count."""
    labels = targets.groupBy("month_label").agg(F.count(F.lit(1)).alias("row_count"))
    start = calendar_month_start("month_label")
    return labels.select(
        "month_label",
        first_number("month_label").alias("first_number"),
        F.year(start).cast("int").alias("cal_year"),
        F.month(start).cast("int").alias("cal_month"),
        "row_count",
    )
