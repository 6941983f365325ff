"""Spark session configuration, shared scratch storage and concurrent execution of actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from slatewright.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Sorting the wide rows in a Parquet split of this size takes a few hundred MB of memory.
SPLIT_BYTES, FILES_PER_SPLIT = 16 << 20, 32

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Data can be heavily skewed toward one league or player. Split skewed join partitions even
    # if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing, solving and multi-day writes are expensive per byte, so keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Streams and loops rerun the same plans, so reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_n_running = Counter()
_own_settings = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("slatewright").config(map=SETTINGS)
    builder = builder.config(map=dict(settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="slatewright-")
    if not checkpoint_dir or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as a temporary Parquet table that lasts until the application ends.

    Unlike `checkpoint`, this allows column pruning and gives joins accurate size statistics.
    A checkpoint inherits its plan's size estimate, which grows rapidly across iterative joins.
    """
    path = folders.create_temp_dir(
        df.sparkSession, get_shared_dir(df.sparkSession), "table"
    )
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each action, for steps that write their output to tables."""
    return _override_conf(spark, SHUFFLE_CLEANUP, "true")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Use small input splits, for steps that do a partitioned write directly from a scan.

    Each write task sorts its entire input and would spill to disk at the default split size.
    """
    with (
        _override_conf(spark, "spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES)),
        _override_conf(
            spark,
            "spark.sql.files.openCostInBytes",
            str(SPLIT_BYTES // FILES_PER_SPLIT),
        ),
    ):
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring the original when the last thread exits the context."""
    key = (spark, name)
    with _lock:
        _own_settings.setdefault(key, spark.conf.get(name))
        _n_running[key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            _n_running[key] -= 1
            if not _n_running[key]:
                del _n_running[key]
                spark.conf.set(name, _own_settings.pop(key))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
