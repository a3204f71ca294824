"""Session-level helpers: the shared checkpoint folder and per-run scratch folders.

Jobs cut long or non-deterministic lineage with reliable ``checkpoint()``
into the folder the cluster names in ``spark.checkpoint.dir``. The setting
is read from the session. Only a local session may leave it unset; it then gets
a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it from the session settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="starledger-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starledger-{label}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, label: str, observe: dict | None = None) -> tuple[DataFrame, dict]:
    """Write ``df`` once to a fresh scratch folder and return a DataFrame reading it back.

    ``observe`` maps names to aggregate columns computed during the write
    (no extra job); their values are returned with the DataFrame. Reused
    intermediate results are written rather than cached, so a lost executor
    never forces recomputation from the raw inputs.
    """
    from pyspark.sql import Observation

    spark = df.sparkSession
    path = scratch_path(spark, label)
    observed: dict = {}
    if observe:
        obs = Observation(f"{label}_{uuid.uuid4().hex[:8]}")
        df = df.observe(obs, *[col.alias(name) for name, col in observe.items()])
        df.write.parquet(path)
        observed = dict(obs.get)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observed


def run_concurrently(*thunks):
    """Run independent driver-side steps (each submitting its own Spark jobs) at the same time.

    Spark schedules jobs from several threads together, so small stages of
    independent steps overlap instead of running one after another. Returns
    the results in order; the first exception is raised after all finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(thunks) <= 1:
        return [t() for t in thunks]
    with ThreadPoolExecutor(max_workers=len(thunks)) as pool:
        futures = [pool.submit(t) for t in thunks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
