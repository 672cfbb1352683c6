"""Default Spark session configuration and session utilities."""

from __future__ import annotations

import math
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs rerun the same plans, some in cloned sessions, so compile each plan only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_JOBS = 8
_PACKAGE_DISTRIBUTION_LOCK = threading.Lock()
_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def build_session(
    app_name: str = "quillmesh",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a batch or streaming ``df`` to a new session, so ``settings`` affect no other query."""
    spark = df.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable by local-mode Python workers, even if it is not installed.

    On a cluster, install it on the executors or pass it to ``spark-submit --py-files``.
    """
    package_dir = Path(__file__).resolve().parent
    sc = spark.sparkContext
    with _PACKAGE_DISTRIBUTION_LOCK:
        if is_local(spark) and package_dir.name not in {
            Path(file).name for file in sc.listFiles
        }:
            sc.addFile(str(package_dir), recursive=True)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large shuffle."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimate_partition_count(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Estimate a partition count for ``row_count`` rows that many short jobs will read."""
    return min(max(1, math.ceil(row_count / rows_per_task)), get_task_slots(spark))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    size, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(size) * _BYTE_UNITS[unit]


def run_in_parallel(
    spark: SparkSession, func: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Map ``func`` over ``items`` concurrently. Its Spark jobs inherit the caller's job group."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
