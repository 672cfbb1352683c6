"""Idempotent keyed inserts and upserts on plain Parquet tables, safe to retry after a crash.

Both are append-only, so a failure cannot lose existing rows, and their cost scales with the
batch size rather than the table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillmesh.operators.ordering import top_k_per_group
from quillmesh.sources import filesystem
from quillmesh.sources.snapshots import get_or_create_snapshot, get_latest_snapshot
from quillmesh.sources.tables import empty_table

VERSION_COLUMN = "row_version"

_MAX_LISTED_PARTITIONS = 32
_COMPACTION_FAN_IN = 8

# The default committer publishes files at job commit, including any left by a crashed write,
# which would duplicate rows on replay. With v2, each task commits its own files.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def read_pruned_for_batch(
    batch_df: DataFrame, path: str, schema: StructType | str, column: str
) -> DataFrame:
    """Read a table, pruned to the rows that could match ``batch_df`` on ``column``.

    If the table is partitioned by the column (date or numeric) and the batch has few distinct
    values, only matching partitions are listed. Otherwise a min/max filter is pushed down.
    """
    spark = batch_df.sparkSession
    if not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    if partitions := filesystem.glob(spark, f"{path}/{column}=*"):
        values = batch_df.select(column).distinct().take(_MAX_LISTED_PARTITIONS + 1)
        if len(values) <= _MAX_LISTED_PARTITIONS:
            suffixes = tuple(f"/{column}={value}" for (value,) in values)
            matching_dirs = [
                directory for directory in partitions if directory.endswith(suffixes)
            ]
            return (
                reader.parquet(*matching_dirs)
                if matching_dirs
                else empty_table(spark, schema)
            )
    min_value, max_value = batch_df.agg(F.min(column), F.max(column)).first()
    return reader.parquet(path).filter(F.col(column).between(min_value, max_value))


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows as a few evenly sized files. A crash may leave a partial write."""
    writer = df.hint("rebalance", *partition_by).write.options(**_COMMITTER_V2_OPTIONS)
    writer.mode("append").partitionBy(*partition_by).parquet(path)


def append_new_rows(
    df: DataFrame, path: str, key_cols: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append rows whose key is not already in the table. Rows sharing a key must be identical.

    The lookup is pruned by the first partition column, or else by the first key column. A small
    batch is broadcast, so the existing keys are only scanned, never shuffled. ``df`` is evaluated
    more than once, so it should be cheap to compute or materialised.
    """
    key_cols = list(key_cols)
    pruned_df = read_pruned_for_batch(
        df, path, df.schema, [*partition_by, *key_cols][0]
    )
    existing_keys = pruned_df.select(key_cols).join(
        df.select(key_cols).distinct(), key_cols, "left_semi"
    )
    append_rows(
        df.dropDuplicates(key_cols).join(existing_keys, key_cols, "left_anti"),
        path,
        partition_by,
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which a row supersedes older versions with the same key.

    Versions are numbered consecutively from 0, like streaming batch IDs, and each is stored as a
    snapshot. Every eight complete snapshots at the same level are compacted into one, sorted by
    key and with superseded rows removed. Reads therefore open a logarithmic number of snapshots,
    and lookups skip compacted files using min/max statistics on the first key column.
    Concurrent writers are not supported.
    """

    path: str
    schema: str
    key: tuple[str, ...]

    def has_version(self, spark: SparkSession, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return self._snapshots(spark, version + 1)[1] > version

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have one row per key. Idempotent for a given ``version``."""
        spark = df.sparkSession
        _, next_version = self._snapshots(spark, version + 1)
        if next_version < version:
            raise ValueError(
                f"version {next_version} of {self.path} must be stored before {version}"
            )
        if next_version == version:
            versioned_df = df.select(
                *self._columns(), F.lit(version).cast("bigint").alias(VERSION_COLUMN)
            )
            writer = versioned_df.hint("rebalance").write
            version_dir = f"{self.path}/1/{version}"
            get_or_create_snapshot(
                spark, version_dir, lambda path: writer.parquet(f"{path}/rows")
            )
        span = _COMPACTION_FAN_IN
        while (version + 1) % span == 0:
            start_version = version + 1 - span
            compact = partial(self._compact, spark, range(start_version, version + 1))
            get_or_create_snapshot(
                spark, f"{self.path}/{span}/{start_version}", compact
            )
            span *= _COMPACTION_FAN_IN

    def upsert_changes(self, df: DataFrame) -> None:
        """Upsert only the new or changed rows of ``df`` as the next version."""
        spark = df.sparkSession
        changed_df = df.select(*self._columns()).subtract(self.read(spark))
        self.upsert(changed_df, self._snapshots(spark)[1])

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        paths = [f"{path}/rows" for path in self._snapshots(spark)[0].values()]
        return self._newest(self._rows(spark, paths)).drop(VERSION_COLUMN)

    def look_up(self, keys: DataFrame, before_version: int) -> DataFrame:
        """Return the latest row prior to ``before_version`` for each of the distinct ``keys``."""
        spark = keys.sparkSession
        key_col = F.col(self.key[0])
        snapshots, _ = self._snapshots(spark, before_version)
        if not snapshots:
            return empty_table(spark, self.schema)
        min_key, max_key = keys.agg(F.min(key_col), F.max(key_col)).first()
        paths = [
            f"{path}/rows" for versions, path in snapshots.items() if len(versions) == 1
        ]
        if manifests := [
            f"{path}/files" for versions, path in snapshots.items() if len(versions) > 1
        ]:
            overlaps = (F.col("lowest") <= max_key) & (F.col("highest") >= min_key)
            matching_files = spark.read.parquet(*manifests).filter(overlaps)
            paths += [unquote(row.file) for row in matching_files.collect()]
        pruned_df = self._rows(spark, paths).filter(key_col.between(min_key, max_key))
        return self._newest(pruned_df.join(keys, list(self.key), "left_semi")).select(
            *self._columns()
        )

    def _snapshots(
        self, spark: SparkSession, before_version: float = math.inf
    ) -> tuple[dict[range, str], int]:
        """Return the fewest snapshots covering versions < ``before_version``, and the next version.

        Snapshots are looked up by path, so those superseded by compaction are never listed.
        """
        span_dirs = filesystem.glob(spark, f"{self.path}/[0-9]*")
        spans = [int(span_dir.rpartition("/")[2]) for span_dir in span_dirs]
        snapshots, next_version = {}, 0
        for span in sorted(spans, reverse=True):
            while next_version + span <= before_version and (
                snapshot := get_latest_snapshot(
                    spark, f"{self.path}/{span}/{next_version}"
                )
            ):
                snapshots[range(next_version, next_version + span)] = snapshot.path
                next_version += span
        return snapshots, next_version

    def _compact(self, spark: SparkSession, versions: range, path: str) -> None:
        snapshots, _ = self._snapshots(spark, versions.stop)
        input_paths = [
            f"{root}/rows"
            for covered, root in snapshots.items()
            if covered.start in versions
        ]
        self._newest(self._rows(spark, input_paths)).orderBy(*self.key).write.parquet(
            f"{path}/rows"
        )
        file_col = F.col("_metadata.file_path").alias("file")
        rows_by_file = self._rows(spark, [f"{path}/rows"]).groupBy(file_col)
        file_stats = rows_by_file.agg(
            F.min(self.key[0]).alias("lowest"), F.max(self.key[0]).alias("highest")
        )
        file_stats.write.parquet(f"{path}/files")

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _rows(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {VERSION_COLUMN} bigint"
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )

    def _newest(self, history: DataFrame) -> DataFrame:
        return top_k_per_group(
            history, self.key, [F.desc(VERSION_COLUMN)], 1, "_age"
        ).drop("_age")
