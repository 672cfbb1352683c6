"""Kafka alternative to file-based messaging. Requires ``spark-sql-kafka`` on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.streaming.job import StreamJob

_BOOTSTRAP_SERVERS_OPTION = "kafka.bootstrap.servers"


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the binary ``key`` and ``value`` columns used by the Kafka sink."""
    key = F.col("msg_key").cast("binary")
    return messages.select(key.alias("key"), F.col("msg_value").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``sentiment_messages`` schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read a topic as a message stream, starting from the earliest offsets."""
    options = {
        _BOOTSTRAP_SERVERS_OPTION: servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def start_topic_writer(
    job: StreamJob, messages: DataFrame, servers: str, topic: str
) -> None:
    """Write messages to a topic from the executors, at least once: a crash may resend a batch."""
    options = {_BOOTSTRAP_SERVERS_OPTION: servers, "topic": topic}
    job.start(
        to_kafka_records(messages).writeStream.format("kafka").options(**options),
        "kafka",
    )
