"""Spark session setup, shared working directories and concurrent job submission."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tallybridge.errors import SettingError

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk in RocksDB, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing a Python call site per column expression takes longer than many small reports do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``.

    The master, memory and shuffle partition count are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("tallybridge")
    return builder.config(map=_DEFAULT_SPARK_CONFIG | (settings or {})).getOrCreate()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors.

    The checkpoint directory is optional only in local mode, which falls back to a temporary
    directory that is deleted on exit.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise SettingError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = _get_local_temp_dir()
    return f"{shared_dir.rstrip('/')}/tallybridge/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallybridge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool, so the Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
