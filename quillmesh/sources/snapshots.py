"""Versioned snapshots of state or models. Incomplete snapshots are ignored."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from quillmesh.sources import filesystem

_COMPLETE = "_COMPLETE"


class Snapshot(NamedTuple):
    number: int
    path: str


def write_snapshot(
    spark: SparkSession, base_dir: str, version: int, write_fn: Callable[[str], object]
) -> Snapshot:
    """Call ``write_fn`` with a new path under ``base_dir``, then write the completion marker.

    Each attempt uses a unique path, so partial output from a crash cannot block a retry.
    """
    path = f"{base_dir}/{version:010d}-{uuid.uuid4().hex}"
    write_fn(path)
    filesystem.touch(spark, f"{path}/{_COMPLETE}")
    return Snapshot(version, path)


def get_latest_snapshot(
    spark: SparkSession, base_dir: str, up_to: int | None = None
) -> Snapshot | None:
    """Return the latest complete snapshot, if any, optionally limited to versions <= ``up_to``."""
    for marker in reversed(filesystem.glob(spark, f"{base_dir}/*/{_COMPLETE}")):
        path = marker.removesuffix(f"/{_COMPLETE}")
        version = int(path.rpartition("/")[2].partition("-")[0])
        if up_to is None or version <= up_to:
            return Snapshot(version, path)
    return None


def get_or_create_snapshot(
    spark: SparkSession, base_dir: str, write_fn: Callable[[str], object]
) -> str:
    """Return the latest snapshot's path, creating a snapshot with ``write_fn`` if none exists."""
    return (
        get_latest_snapshot(spark, base_dir)
        or write_snapshot(spark, base_dir, 0, write_fn)
    ).path
