"""Checkpoints and scratch tables for intermediate results that must survive executor loss.

Data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.session import is_local, with_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A checkpoint inherits its source plan's size estimate, and joins multiply estimates. In a loop
# they soon reach millions of digits and stall planning. A stored table reports its actual size.
_STATS_REFRESH_INTERVAL = 6


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="quillmesh-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``df`` and return it with its row count (``rows``) and any ``aggregates``."""
    result = materialize(df)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return result, result.agg(F.count("*").alias("rows"), *agg_exprs).first().asDict()


def store(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write a new Parquet table to ``path`` (a scratch path by default) and read it back."""
    path = path or new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_and_clean_shuffle(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table like :func:`store`, and have Spark delete its shuffle files immediately.

    Shuffle files otherwise remain until the next garbage collection, so the large shuffles of
    a multi-step job would accumulate on the executors' disks.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    with_settings(df, _SHUFFLE_CLEANUP_SETTINGS).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_statistics(df: DataFrame, iteration: int) -> DataFrame:
    """Periodically reset size estimates with a Parquet round trip. ``iteration`` is 1-based."""
    return store(df, "loop-state") if iteration % _STATS_REFRESH_INTERVAL == 0 else df
