"""Streaming sources and orchestration of a job's stages under one output directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quillmesh.scratch import new_scratch_path
from quillmesh.session import SHUFFLE_PARTITIONS, with_settings
from quillmesh.sources import filesystem
from quillmesh.sources.schemas import TABLES
from quillmesh.sources.tables import empty_table, read_if_present

DEFAULT_INTERVAL = "5 seconds"
FILES_PER_BATCH = 1_000

# By default Spark ignores a file that was modified over a week before the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, regardless of file age.

    A backlog is processed in micro-batches of at most ``files_per_batch`` files.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxFilesPerTrigger=files_per_batch,
    )
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, using its declared schema."""
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    return read_stream(spark, f"{data_dir}/{{{name}}}.parquet", TABLES[name])


class StreamJob:
    """A multi-stage streaming job. Each stage has a table and a checkpoint under ``output``.

    Stages trigger every ``interval``. With ``interval=None``, each stage instead processes all
    available input and terminates before the next one starts. In both modes, a new job with the
    same ``output`` resumes from the existing checkpoints.
    """

    def __init__(
        self, spark: SparkSession, output: str, interval: str | None = DEFAULT_INTERVAL
    ) -> None:
        if not output:
            raise ValueError("a streaming job needs an output folder")
        self.spark = spark
        self._output = output
        self._interval = interval
        self._running: list[StreamingQuery] = []

    @classmethod
    def catch_up_once(cls, spark: SparkSession, purpose: str) -> StreamJob:
        """Create a job that processes all available input into a new shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose), interval=None)

    def path(self, stage: str) -> str:
        """Return the path of a stage's output table."""
        return f"{self._output}/{stage}"

    def append(
        self,
        df: DataFrame,
        stage: str,
        state_partitions: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Start a stage that appends ``df`` to its table with exactly-once semantics.

        A stateful stage commits one state store per shuffle partition in every batch. If the state
        is small, set ``state_partitions`` low to avoid a large cluster's thousands of partitions.
        """
        if state_partitions:
            df = with_settings(df, {SHUFFLE_PARTITIONS: str(state_partitions)})
        writer = df.writeStream.format("parquet").partitionBy(*partition_by)
        self.start(writer.option("path", self.path(stage)), stage)

    def mapped(
        self,
        df: DataFrame,
        stage: str,
        transform: Callable[[DataFrame], DataFrame],
        row_wise: bool,
    ) -> DataFrame:
        """Return ``transform(df)`` as a stream.

        Unless the transform is ``row_wise``, it runs per micro-batch in a separate stage, where it
        can join and aggregate. Each batch is committed atomically, so replays add no duplicates.
        """
        if row_wise:
            return transform(df)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            path = f"{self.path(stage)}/batch-{batch_id}"
            if not filesystem.exists(self.spark, path):
                staging_path = f"{self._output}/unfinished/{uuid.uuid4().hex}"
                transform(batch_df).write.parquet(staging_path)
                filesystem.rename(self.spark, staging_path, path)

        output_stream = self.follow(
            stage, transform(empty_table(self.spark, df.schema)).schema
        )
        self.for_each_batch(df, stage, commit_batch)
        return output_stream

    def for_each_batch(
        self, df: DataFrame, stage: str, write_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Start a stage that calls ``write_fn`` with each micro-batch and its batch ID.

        The last batch is replayed after a crash, so ``write_fn`` must be idempotent.
        """
        self.start(df.writeStream.foreachBatch(write_fn), stage)

    def start(self, writer: DataStreamWriter, stage: str) -> None:
        """Start a stage with the sink configured on ``writer``."""
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self._output}/checkpoints/{stage}"
        )
        query = writer.trigger(**trigger).start()
        if self._interval:
            self._running.append(query)
        else:
            query.awaitTermination()

    def follow(self, stage: str, schema: StructType | str) -> DataFrame:
        """Read a stage's table as the input stream for a downstream stage."""
        filesystem.make_dirs(self.spark, self.path(stage))
        return read_stream(self.spark, self.path(stage), schema)

    def read(self, stage: str, schema: StructType | str) -> DataFrame:
        """Read a stage's current output as a batch DataFrame."""
        return read_if_present(self.spark, self.path(stage), schema)

    def wait(self) -> None:
        """Block until a stage fails or is stopped, then stop the others."""
        try:
            while self._running and not any(
                query.awaitTermination(1) for query in self._running
            ):
                pass
        finally:
            self.stop()

    def process_available(self) -> None:
        """Block until every running stage has processed all available input."""
        for query in self._running:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all stages."""
        while self._running:
            self._running.pop().stop()
