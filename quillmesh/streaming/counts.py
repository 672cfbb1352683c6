"""Streaming counts per 30-minute window, either finalised by watermark or updated by late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillmesh.functions.times import HALF_HOUR, epoch_hour, window_start
from quillmesh.scratch import materialize
from quillmesh.sources.keyed_tables import UpsertTable
from quillmesh.streaming.job import StreamJob

_COUNTS_TABLE = "counts"


def closed_window_counts(
    df: DataFrame, time_col: str, group_cols: Sequence[str], delay: str
) -> DataFrame:
    """Emit the count ``n`` of each 30-minute window once, when the watermark passes its end.

    The watermark lags by ``delay``. A closed window's state is evicted and later rows are dropped.
    """
    window = F.window(time_col, f"{HALF_HOUR.seconds} seconds")
    counts = (
        df.withWatermark(time_col, delay)
        .groupBy(window, *group_cols)
        .agg(F.count("*").alias("n"))
    )
    return counts.select(F.col("window.start").alias("window_start"), *group_cols, "n")


class RunningCounts:
    """A job's running row counts ``n``, grouped by ``window_start`` and ``group_schema`` columns.

    Late rows always update their window. That would require unbounded streaming state, so the
    table holds the state instead: each batch reads the affected hours as of the previous batch
    and upserts the new totals. Replays compute the same totals, so updates are idempotent.
    """

    def __init__(self, job: StreamJob, group_schema: str) -> None:
        self._job = job
        self._by = StructType.fromDDL(group_schema).names
        self._table = UpsertTable(
            job.path(_COUNTS_TABLE),
            f"window_start timestamp, {group_schema}, n bigint, hour int",
            key=("hour", "window_start", *self._by),
        )

    def start(self, df: DataFrame, time_col: str) -> None:
        """Start the stage that counts rows per window of the timestamp column ``time_col``."""
        windowed_df = df.select(
            epoch_hour(time_col).alias("hour"),
            window_start(time_col).alias("window_start"),
            *self._by,
        )
        self._job.for_each_batch(windowed_df, _COUNTS_TABLE, self._add)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read(self._job.spark).drop("hour")

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = list(self._table.key)
        batch_counts = materialize(batch_df.groupBy(*key_cols).count())
        joined_df = batch_counts.join(
            self._table.look_up(batch_counts, before_version=batch_id), key_cols, "left"
        )
        total = F.col("count") + F.coalesce("n", F.lit(0))
        self._table.upsert(joined_df.withColumn("n", total), batch_id)
