"""Structured Streaming over the two landing feeds.

Headers and lines are read as file streams with fixed schemas. Every query
keeps its progress in a checkpoint folder, so a restart resumes without loss
or repeats. Sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers that overwrite one folder per micro-batch id, which
makes a replayed micro-batch idempotent.

Results never depend on arrival order or on how the feeds are split into
micro-batches: rows of both feeds are stored and joined with whatever arrives
later, and incremental aggregates are merged from per-batch partial results.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starledger import schemas
from starledger.functions.dates import parse_date_strict
from starledger.operators import reports, star
from starledger.operators.keys import null_safe_join
from starledger.sources.feeds import conform_csv, matching_files, remove_folder

# Days that files may arrive out of landing order where stored rows are let go.
LATENESS = 1
# Stored feeds and results take a quarter to a third less room than with Spark's default, in the same time.
COMPRESSION = "zstd"
RECORD = ("order_id", "order_date", "customer_name", "state", "city")


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoints, state and outputs."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/out/{name}"


def _file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None) -> DataFrame:
    """A file stream over ``path``: a folder of files, or one file (its folder, filtered by name).

    Parquet files are read with the fixed schema. CSV files (a path ending in
    ``.csv``, or ``*.csv`` in a folder) are read as text, matched and cast by
    column name, and stamped with the file's modification time as
    ``landed_at`` when they carry none. All files need the same column order;
    one that differs fails the query.
    """
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, name = path.rstrip("/"), None
    if any(is_file for _, is_file in matching_files(spark, path)):
        folder, name = os.path.split(folder)
    is_csv = name.lower().endswith(".csv") if name else bool(matching_files(spark, f"{folder}/*.[cC][sS][vV]"))
    if not is_csv:
        if name is not None:
            reader = reader.option("pathGlobFilter", name)
        return reader.schema(schema).parquet(folder)
    options = {"header": True, "escape": '"', "pathGlobFilter": name or "*.[cC][sS][vV]"}
    delivered = spark.read.options(**options).csv(folder).columns
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in delivered])
    # Without enforcement, a file whose header differs stops the stream instead of swapping columns.
    return conform_csv(reader.schema(text_schema).options(**options, enforceSchema=False).csv(folder), schema)


def read_header_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return _file_stream(spark, path, schemas.ORDER_HEADERS, files_per_trigger)


def read_line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return _file_stream(spark, path, schemas.ORDER_LINES, files_per_trigger)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _kept_headers(headers: DataFrame) -> DataFrame:
    return headers.select(
        "order_id", parse_date_strict("order_date").alias("order_date"), *star.CUSTOMER_KEY, "landed_at"
    ).where(star.after_watermark(F.col("order_date"), star.EPOCH_WATERMARK))


def arrivals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Kept headers and lines with an order id as one stream, so each micro-batch holds the news of both feeds."""
    h = _kept_headers(headers).withColumn("is_header", F.lit(True))
    l = lines.where(F.col("order_id").isNotNull()).withColumn("is_header", F.lit(False))
    return h.unionByName(l, allowMissingColumns=True)


@dataclass(frozen=True)
class Delays:
    """Days that a line may land before and after its header row and still join it."""

    before: int
    after: int


def pairs_within(days_before: int, days_after: int) -> Delays:
    """Delays for :func:`ingest_pairs`, so that it joins only lines that land near their header.

    A line joins if it landed at most ``days_before`` days before the header row
    and ``days_after`` days after it, bounds included, a day being 24 hours.
    Stored rows past these delays are let go. Files may arrive up to
    ``LATENESS`` days out of landing order.
    """
    return Delays(days_before, days_after)


STORED = "batch bigint, header_day int, line_day int"


class PairFinder:
    """Finds the (header, line) pairs that each micro-batch of :func:`arrivals` completes.

    A line may arrive before or after its header, so the rows of every
    micro-batch are stored under ``root`` and joined with later ones. That is an ordinary
    join of tables: a large backlog is shuffled once, while a small
    micro-batch is broadcast to the stored rows.

    With ``delays``, rows that no later row can join are not read again. Their
    folders are removed if this finder wrote them; those of earlier runs stay.
    """

    def __init__(self, root: str, delays: Delays | None = None) -> None:
        self.root, self.delays = root, delays
        self.written: set[int] = set()

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/rows/batch={batch_id}"

    def _store(self, batch: DataFrame, batch_id: int) -> tuple[int, int | None, int | None]:
        """Write the micro-batch; return its id and the last landing days of its headers and lines."""
        day = F.unix_date(F.to_date("landed_at"))
        seen = Observation()
        observed = batch.observe(
            seen,
            F.max(F.when(F.col("is_header"), day)).alias("header_day"),
            F.max(F.when(~F.col("is_header"), day)).alias("line_day"),
        )
        observed.write.mode("overwrite").parquet(self._folder(batch_id), compression=COMPRESSION)
        self.written.add(batch_id)
        return batch_id, seen.get["header_day"], seen.get["line_day"]

    def _needed(self, stored: list[tuple]) -> list[tuple]:
        """The stored micro-batches with rows that a later row may still join."""
        if self.delays is None:
            return stored
        last_header, last_line = (max((row[i] for row in stored if row[i] is not None), default=None) for i in (1, 2))

        def within(day: int | None, days: int, other: int | None) -> bool:
            return day is not None and (other is None or other <= day + days + LATENESS)

        return [
            row for row in stored
            if within(row[1], self.delays.after, last_line) or within(row[2], self.delays.before, last_header)
        ]

    def _let_go(self, spark: SparkSession, needed: set[int]) -> None:
        for batch_id in self.written - needed:
            remove_folder(spark, self._folder(batch_id))
            self.written.remove(batch_id)

    def _join(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        h = headers.where("is_header").select("order_id", "order_date", *star.CUSTOMER_KEY, F.col("landed_at").alias("header_at"))
        l = lines.where("NOT is_header").drop("is_header", "order_date", *star.CUSTOMER_KEY)
        pairs = h.join(l, "order_id")
        if self.delays is not None:
            earliest, latest = dt.timedelta(days=-self.delays.before), dt.timedelta(days=self.delays.after)
            pairs = pairs.where((F.col("landed_at") - F.col("header_at")).between(F.lit(earliest), F.lit(latest)))
        return pairs.drop("header_at", "landed_at")

    def __call__(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store the micro-batch; return its new pairs, and its rows as stored."""
        spark = batch.sparkSession
        read = lambda ids: spark.read.schema(batch.schema).parquet(*map(self._folder, ids))
        index = f"{self.root}/stored/batch="
        # The micro-batch before is committed, so what it no longer listed is never read again.
        earlier = [tuple(r) for r in spark.read.schema(STORED).parquet(f"{index}{batch_id - 1}").collect()] if batch_id else []
        self._let_go(spark, {row[0] for row in earlier})
        listed = self._needed([*earlier, self._store(batch, batch_id)])
        spark.createDataFrame(listed, STORED).coalesce(1).write.mode("overwrite").parquet(f"{index}{batch_id}")
        new = read([batch_id])
        pairs = self._join(new, new)
        if earlier:
            old = read([row[0] for row in earlier])
            pairs = pairs.unionAll(self._join(new, old)).unionAll(self._join(old, new))
        return pairs, new


PAIRS = (
    "order_id string, order_date date, customer_name string, state string, city string, category string,"
    " sub_category string, quantity int, amount decimal(10,2), profit decimal(10,2)"
)


def ingest_pairs(
    spark: SparkSession,
    headers_path: str,
    lines_path: str,
    paths: StreamPaths,
    files_per_trigger: int | None = None,
    delays: Delays | None = None,
) -> DataFrame:
    """Continuously append (header, line) pairs with natural keys to a file table; return it.

    Without ``delays`` a line may arrive any time before or after its header.
    """
    news = arrivals(
        read_header_stream(spark, headers_path, files_per_trigger),
        read_line_stream(spark, lines_path, files_per_trigger),
    )
    out = paths.output("order_pairs")
    find = PairFinder(paths.output("order_feeds"), delays)
    columns = [f.name for f in T.StructType.fromDDL(PAIRS)]
    _run(
        news.writeStream.foreachBatch(_per_batch_writer(out, lambda batch, i: find(batch, i)[0].select(*columns)))
        .option("checkpointLocation", paths.checkpoint("order_pairs"))
        .trigger(availableNow=True)
        .start()
    )
    return _read_batches(spark, out, PAIRS).select(*columns)


def resolve_pair_keys(pairs: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Give streamed pairs their surrogate ids from dimensions built over the whole input."""
    keyed = null_safe_join(pairs, customers.select("customer_id", *star.CUSTOMER_KEY), star.CUSTOMER_KEY, "left")
    keyed = null_safe_join(keyed, products.select("product_id", *star.PRODUCT_KEY), star.PRODUCT_KEY, "left")
    return keyed.select(*star.FACT_COLUMNS)


def _per_batch_writer(root: str, transform: Callable[[DataFrame, int], DataFrame], after=None):
    """foreachBatch function writing ``transform(batch, id)`` to ``root/batch=<id>`` (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id)
        rows.write.mode("overwrite").parquet(f"{root}/batch={batch_id}", compression=COMPRESSION)
        if after is not None:
            after(batch.sparkSession)

    return write


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # no batch has been written yet


DAY_TOTALS = "order_date date, customer_name string, state string, city string, amount decimal(20,2), lines bigint"


def monthly_report_from_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Monthly revenue from the totals that the micro-batches stored."""
    totals = _read_batches(spark, paths.output("revenue_totals"), DAY_TOTALS)
    # The natural key identifies a customer; a struct of it is never null,
    # even when parts of the key are. Rows without lines only bring a date.
    customer = F.when(F.col("lines") > 0, F.struct(*star.CUSTOMER_KEY))
    return reports.period_totals(totals.withColumn("customer_id", customer), reports.MONTH)


def stream_monthly_revenue(
    spark: SparkSession, headers_path: str, lines_path: str, paths: StreamPaths, files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the monthly revenue report current as headers and lines stream in.

    Each micro-batch brings new pairs and the dates of all its headers. It
    is reduced to totals per date and customer; then the report is
    recomputed from all totals and overwritten, so it always covers what has arrived.
    """
    report_path = paths.output("monthly_revenue")
    refreshed: list[bool] = []

    def refresh(session: SparkSession) -> None:
        monthly_report_from_state(session, paths).write.mode("overwrite").parquet(report_path)
        refreshed.append(True)

    news = arrivals(
        read_header_stream(spark, headers_path, files_per_trigger),
        read_line_stream(spark, lines_path, files_per_trigger).select("order_id", "amount", "landed_at"),
    )
    find = PairFinder(paths.output("revenue_feeds"))

    def day_totals(batch: DataFrame, batch_id: int) -> DataFrame:
        pairs, new = find(batch, batch_id)
        no_pair = [F.lit(None).cast(new.schema[c].dataType).alias(c) for c in (*star.CUSTOMER_KEY, "amount")]
        dates = new.where("is_header").select("order_date", *no_pair, F.lit(0).alias("lines"))
        return (
            pairs.select("order_date", *star.CUSTOMER_KEY, "amount", F.lit(1).alias("lines"))
            .unionAll(dates)
            .groupBy("order_date", *star.CUSTOMER_KEY)
            .agg(F.sum("amount").cast("decimal(20,2)").alias("amount"), F.sum("lines").alias("lines"))
        )

    _run(
        news.writeStream.foreachBatch(_per_batch_writer(paths.output("revenue_totals"), day_totals, refresh))
        .option("checkpointLocation", paths.checkpoint("revenue_totals"))
        .trigger(availableNow=True)
        .start()
    )
    if not refreshed:
        # No new files in this run (for example a restart): publish the current state.
        refresh(spark)
    return spark.read.parquet(report_path).orderBy(F.col("year").desc(), F.col("month").desc())


NEW_CUSTOMER_PARTIALS = "customer_name string, state string, city string, first_landed_at timestamp_ntz, header_rows bigint"


def stream_new_customers(
    spark: SparkSession, headers_path: str, customer_keys: DataFrame, paths: StreamPaths,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Buyers of strictly dated headers who are not stored customer members, reported once each."""
    stored = customer_keys.select(*star.CUSTOMER_KEY).distinct()

    def unseen(batch: DataFrame, _batch_id: int) -> DataFrame:
        per_key = batch.groupBy(*star.CUSTOMER_KEY).agg(
            F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("header_rows")
        )
        return null_safe_join(per_key, stored, star.CUSTOMER_KEY, "left_anti")

    kept = read_header_stream(spark, headers_path, files_per_trigger).where(
        parse_date_strict("order_date").isNotNull()
    )
    _run(
        kept.writeStream.foreachBatch(_per_batch_writer(paths.output("new_customers"), unseen))
        .option("checkpointLocation", paths.checkpoint("new_customers"))
        .trigger(availableNow=True)
        .start()
    )
    partials = _read_batches(spark, paths.output("new_customers"), NEW_CUSTOMER_PARTIALS).select(
        *star.CUSTOMER_KEY, "first_landed_at", "header_rows"
    )
    return partials.groupBy(*star.CUSTOMER_KEY).agg(
        F.min("first_landed_at").alias("first_landed_at"), F.sum("header_rows").cast("bigint").alias("header_rows")
    )


COUNTERS = (
    "header_rows",
    "line_rows",
    "headers_no_id",
    "headers_bad_date",
    "lines_null_measure",
    "lines_bad_business_rule",
)


def stream_quality_counters(
    spark: SparkSession, headers_path: str, lines_path: str, paths: StreamPaths, files_per_trigger: int | None = None
) -> DataFrame:
    """Running data-quality counters over both feeds, published after every micro-batch.

    Both streams are mapped to one row of 0/1 flags each and unioned; a
    global streaming sum (complete mode) keeps the running totals in state.
    """
    zero = F.lit(0).cast("bigint")
    headers = read_header_stream(spark, headers_path, files_per_trigger).select(
        F.lit(1).cast("bigint").alias("header_rows"),
        zero.alias("line_rows"),
        F.col("order_id").isNull().cast("bigint").alias("headers_no_id"),
        parse_date_strict("order_date").isNull().cast("bigint").alias("headers_bad_date"),
        zero.alias("lines_null_measure"),
        zero.alias("lines_bad_business_rule"),
    )
    rule_ok = F.coalesce(F.expr("amount > 0") & F.expr("profit >= -2 * amount"), F.lit(False))
    lines = read_line_stream(spark, lines_path, files_per_trigger).select(
        zero.alias("header_rows"),
        F.lit(1).cast("bigint").alias("line_rows"),
        zero.alias("headers_no_id"),
        zero.alias("headers_bad_date"),
        (F.col("amount").isNull() | F.col("profit").isNull() | F.col("quantity").isNull())
        .cast("bigint")
        .alias("lines_null_measure"),
        (~rule_ok).cast("bigint").alias("lines_bad_business_rule"),
    )
    totals = headers.unionByName(lines).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])
    out = paths.output("quality_counters")

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint("quality_counters"))
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(out).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS])


DEDUPED = "order_id string, order_date string, customer_name string, state string, city string, landed_at timestamp_ntz"


def stream_dedupe_headers(
    spark: SparkSession, headers_path: str, paths: StreamPaths, files_per_trigger: int | None = None
) -> DataFrame:
    """Emit each distinct header record once, with the earliest landing of its copies.

    Each micro-batch keeps the earliest landing per record and appends, under
    its batch id, only records not emitted before or whose copy landed
    earlier than the emitted one (a copy can arrive late). Readers take one
    row per record with its earliest landing, so a copy that arrives after
    its record was emitted adds no row.
    """
    out = paths.output("deduped_headers")

    def emit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        firsts = batch.groupBy(*RECORD).agg(F.min("landed_at").alias("landed_at"))
        earlier = (
            _read_batches(session, out, DEDUPED + ", batch int")
            .where(F.col("batch") < batch_id)
            .groupBy(*RECORD)
            .agg(F.min("landed_at").alias("_emitted_at"))
        )
        joined = null_safe_join(firsts, earlier, RECORD, "left")
        new = joined.where(F.col("_emitted_at").isNull() | (F.col("landed_at") < F.col("_emitted_at")))
        new.select(*RECORD, "landed_at").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(
        read_header_stream(spark, headers_path, files_per_trigger)
        .writeStream.foreachBatch(emit)
        .option("checkpointLocation", paths.checkpoint("deduped_headers"))
        .trigger(availableNow=True)
        .start()
    )
    return emitted_headers(spark, out)


def emitted_headers(spark: SparkSession, out: str) -> DataFrame:
    """The deduplicated header table: one row per record with its earliest landing."""
    return (
        _read_batches(spark, out, DEDUPED + ", batch int")
        .groupBy(*RECORD)
        .agg(F.min("landed_at").alias("landed_at"))
    )
