"""Streaming jobs over a data folder: each runs its streams to completion and returns the result.

Each function takes ``(spark, data_dir)``, consumes every available file with
``availableNow`` triggers and returns the final table. Checkpoints and outputs
lie in the folder ``root``; a later call with the same folder goes on where
the last one stopped. Without it, a fresh folder under the session's shared
checkpoint folder is used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from starledger.plans.first_load import FirstLoad
from starledger.plans.inputs import RawInputs, table_path
from starledger.session import scratch_path
from starledger.streaming import feeds

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def rocksdb_state(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run ``job`` with streaming state in RocksDB, unless the session chose a provider.

    The default provider holds state in executor memory, RocksDB keeps it on
    local disk with a bounded memory footprint. The session's setting is as
    before once the job's streams have ended.
    """

    @wraps(job)
    def run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
        if spark.conf.get(STATE_STORE_SETTING, None) is not None:
            return job(spark, data_dir, root)
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        try:
            return job(spark, data_dir, root)
        finally:
            spark.conf.unset(STATE_STORE_SETTING)

    return run


def _paths(spark: SparkSession, label: str, root: str | None) -> feeds.StreamPaths:
    return feeds.StreamPaths(root or scratch_path(spark, label))


def stream_order_ingest_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream both feeds into the line-grain fact; ids from dimensions over the whole input."""
    paths = _paths(spark, "stream-ingest", root)
    pairs = feeds.ingest_pairs(
        spark, table_path(spark, data_dir, "order_headers"), table_path(spark, data_dir, "order_lines"), paths
    )
    load = FirstLoad.from_folder(spark, data_dir)
    return feeds.resolve_pair_keys(pairs, load.dim_customers, load.dim_products)


# Landing delays that the bounded ingest allows between a header and its lines, in days.
LINE_BEFORE, LINE_AFTER = 30, 200


def stream_order_ingest_bounded_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream both feeds into fact lines with natural keys, joining only lines that land near their header."""
    return feeds.ingest_pairs(
        spark,
        table_path(spark, data_dir, "order_headers"),
        table_path(spark, data_dir, "order_lines"),
        _paths(spark, "stream-ingest-bounded", root),
        delays=feeds.pairs_within(LINE_BEFORE, LINE_AFTER),
    )


def stream_monthly_revenue_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly revenue kept current while both feeds stream in."""
    return feeds.stream_monthly_revenue(
        spark,
        table_path(spark, data_dir, "order_headers"),
        table_path(spark, data_dir, "order_lines"),
        _paths(spark, "stream-monthly", root),
    )


@rocksdb_state
def stream_new_customers_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Buyers not yet stored as customer members, detected as headers stream in."""
    return feeds.stream_new_customers(
        spark,
        table_path(spark, data_dir, "order_headers"),
        RawInputs.from_folder(spark, data_dir).customer_keys,
        _paths(spark, "stream-new-customers", root),
    )


@rocksdb_state
def stream_quality_counters_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running data-quality counters over both feeds."""
    return feeds.stream_quality_counters(
        spark,
        table_path(spark, data_dir, "order_headers"),
        table_path(spark, data_dir, "order_lines"),
        _paths(spark, "stream-counters", root),
    )


@rocksdb_state
def stream_dedupe_headers_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each distinct header record once, with its first landing time."""
    return feeds.stream_dedupe_headers(
        spark, table_path(spark, data_dir, "order_headers"), _paths(spark, "stream-dedupe", root)
    )
