"""Consumers of ``sentiment_messages``, a message log with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.functions.messages import decode_sentiment, sentiment_name
from quillmesh.functions.times import HALF_HOUR, epoch_hour
from quillmesh.sources import schemas
from quillmesh.sources.keyed_tables import append_new_rows
from quillmesh.streaming.counts import RunningCounts
from quillmesh.streaming.job import StreamJob, stream_table

RECORDS, QUARANTINE = "records", "quarantine"

_RECORD_KEY = ("partition_no", "msg_offset")
_RECORD = """
    partition_no bigint, msg_offset bigint, appended_at timestamp, text string, sentiment int
"""


def start_message_index(job: StreamJob, messages: DataFrame) -> None:
    """Deduplicate messages, store valid ones decoded and quarantine the rest with their raw value.

    Duplicates can arrive at any time but share a timestamp, so each batch is only checked against
    the hourly partitions it touches.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = batch_df.filter(F.col("sentiment").isNotNull()).withColumnRenamed(
            "msg_key", "text"
        )
        invalid_df = batch_df.filter(F.col("sentiment").isNull())
        append_new_rows(
            valid_df.drop("msg_value"), job.path(RECORDS), _RECORD_KEY, ["hour"]
        )
        append_new_rows(
            invalid_df.drop("sentiment"), job.path(QUARANTINE), _RECORD_KEY, ["hour"]
        )

    derived_cols = {
        "sentiment": decode_sentiment("msg_value"),
        "hour": epoch_hour("appended_at"),
    }
    job.for_each_batch(messages.withColumns(derived_cols), RECORDS, write_batch)


def read_records(job: StreamJob) -> DataFrame:
    """Read the valid records written by :func:`start_message_index`."""
    return job.read(RECORDS, f"{_RECORD}, hour int").drop("hour")


def read_quarantine(job: StreamJob) -> DataFrame:
    """Read the invalid records quarantined by :func:`start_message_index`."""
    return job.read(QUARANTINE, f"{schemas.SENTIMENT_MESSAGES}, hour int").drop("hour")


def get_sentiment_counts(job: StreamJob) -> RunningCounts:
    """Return the job's running counts by 30-minute window and sentiment."""
    return RunningCounts(job, "sentiment int")


def read_sentiment_series(job: StreamJob) -> DataFrame:
    """Read the :func:`get_sentiment_counts` table, adding window end times and sentiment names."""
    return (
        get_sentiment_counts(job)
        .read()
        .select(
            "window_start",
            (F.col("window_start") + HALF_HOUR).alias("window_end"),
            "sentiment",
            sentiment_name("sentiment").alias("sentiment_name"),
            "n",
        )
    )


def start_dashboard(job: StreamJob, messages: DataFrame) -> None:
    """Index the messages and count the stored records by 30-minute window and sentiment."""
    start_message_index(job, messages)
    get_sentiment_counts(job).start(job.follow(RECORDS, _RECORD), "appended_at")


def stream_message_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole message log and return the decoded records."""
    job = StreamJob.catch_up_once(spark, "message-index")
    start_message_index(job, stream_table(spark, data_dir, "sentiment_messages"))
    return read_records(job)


def sentiment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole message log and return the dashboard's sentiment time series."""
    job = StreamJob.catch_up_once(spark, "dashboard")
    start_dashboard(job, stream_table(spark, data_dir, "sentiment_messages"))
    return read_sentiment_series(job)
