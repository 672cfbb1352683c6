"""Deduplicated archive of the live feed, keeping the earliest delivery of each post.

``posts`` is append-only and partitioned by ``post_date``. In the rare case that an earlier
delivery of an archived post arrives late, it is also appended, and the existing row is tombstoned
in ``superseded``. Filtering those rows on read is far cheaper than rewriting a daily partition.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.functions.times import utc_date
from quillmesh.plans.posts import deduplicate_posts
from quillmesh.scratch import materialize_with_metrics
from quillmesh.sources import schemas
from quillmesh.sources.keyed_tables import UpsertTable, append_new_rows, append_rows
from quillmesh.streaming.job import StreamJob, stream_table

POSTS = "posts"
IDS = "ids"
SUPERSEDED = "superseded"

_POST = f"{schemas.LIVE_POSTS}, post_date date"
_DELIVERY = "post_id bigint, received_at timestamp"


def get_archived_ids_table(job: StreamJob) -> UpsertTable:
    """Return the ``post_id`` to ``received_at`` index. Each batch reads only its own ID range."""
    return UpsertTable(job.path(IDS), _DELIVERY, key=("post_id",))


def _merge(job: StreamJob, deliveries: DataFrame, batch_id: int) -> None:
    """Idempotently merge a micro-batch into the archive by ``post_id``."""
    ids_table = get_archived_ids_table(job)
    batch_df = deliveries.withColumn("post_date", utc_date("created_at"))
    existing_ids = ids_table.look_up(
        batch_df.select("post_id").distinct(), batch_id
    ).toDF("post_id", "stored_at")
    is_earliest = F.col("stored_at").isNull() | (
        F.col("received_at") < F.col("stored_at")
    )
    upserts_df, metrics = materialize_with_metrics(
        deduplicate_posts(batch_df)
        .join(existing_ids, "post_id", "left")
        .filter(is_earliest),
        replacing=F.count("stored_at"),
    )
    # IDs are committed first, so a batch can only have written posts if its ID version exists.
    is_replay = ids_table.has_version(job.spark, batch_id)
    ids_table.upsert(upserts_df, batch_id)
    if metrics["replacing"]:
        superseded_df = upserts_df.select(
            "post_id", F.col("stored_at").alias("received_at")
        ).dropna()
        append_rows(superseded_df, job.path(SUPERSEDED))
    posts = upserts_df.drop("stored_at")
    if is_replay:
        append_new_rows(
            posts, job.path(POSTS), ["post_id", "received_at"], ["post_date"]
        )
    else:
        append_rows(posts, job.path(POSTS), ["post_date"])


def start_archive(job: StreamJob, posts: DataFrame) -> None:
    """Start deduplicating and archiving a stream of posts. Late posts are not dropped."""
    job.for_each_batch(posts, POSTS, partial(_merge, job))


def read_archive(job: StreamJob) -> DataFrame:
    """Read the deduplicated archive. Filtering on ``post_date`` enables partition pruning."""
    superseded_df = job.read(SUPERSEDED, _DELIVERY)
    posts = job.read(POSTS, _POST)
    return posts.join(superseded_df, superseded_df.columns, "left_anti").select(
        *posts.columns
    )


def stream_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available posts in the feed and return the archive."""
    job = StreamJob.catch_up_once(spark, "post-archive")
    start_archive(job, stream_table(spark, data_dir, "live_posts"))
    return read_archive(job)
