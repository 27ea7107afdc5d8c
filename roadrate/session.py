"""Spark session setup, shared scratch storage and helpers for running Spark actions."""

import atexit
import re
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrate.sources import files

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike Spark's default INT96, this encoding lets timestamp predicate pushdown skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A job runs hundreds of stages. A shared class loader and a larger codegen cache avoid recompiling them.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Rollups run several aggregations in one task, and each allocates whole memory pages up front.
    "spark.buffer.pageSize": "4m",
    # Split skewed join partitions even when an aggregation on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
MAX_CONCURRENT_ACTIONS = 12

_scratch_lock = threading.Lock()
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Under spark-submit, omit `master` so that the launcher sets it."""
    builder = SparkSession.builder.appName("roadrate").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results, configured by `spark.checkpoint.dir`.

    In local mode, this defaults to a temporary directory that is deleted on process exit.
    On a cluster the setting is required, because only shared storage survives executor loss.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        scratch_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not scratch_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            scratch_dir = tempfile.mkdtemp(prefix="roadrate-")
            atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{get_scratch_root(spark)}/roadrate-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, enables column pruning in later scans,
    and gives the optimizer the table's actual size for choosing join strategies.
    """
    path = new_scratch_path(df.sparkSession, "table")
    cleanup = files.claim(df.sparkSession, path)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = cleanup
    for tracked_dfs in _scopes.get():
        tracked_dfs.append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _cleanup_callbacks.pop(df)()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], None]]:
    """Release the DataFrames materialized in this scope on exit, except those passed to the yielded callback."""
    tracked_dfs = []
    token = _scopes.set((*_scopes.get(), tracked_dfs))
    try:
        yield tracked_dfs.remove
    finally:
        _scopes.reset(token)
        release_materialized(*[df for df in tracked_dfs if df in _cleanup_callbacks])


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow tables co-partitioned on a subset of the join keys to join without another shuffle."""
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        if previous_value != "false":
            spark.conf.set(conf_key, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike `materialize`, this preserves partitions and row order, as seeded fits require."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted values, using Arrow so that no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so that joins and unions with it are eliminated."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).where(F.lit(False))


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, *actions: Callable, max_workers: int = MAX_CONCURRENT_ACTIONS
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
