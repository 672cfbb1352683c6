"""Streaming sentiment monitoring: score ``live_posts`` on arrival and compute windowed counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.functions.messages import decode_sentiment, encode_sentiment
from quillmesh.functions.text import hashtags, matches_topic
from quillmesh.functions.times import utc_date
from quillmesh.operators.lexicon import Lexicon
from quillmesh.operators.sentiment import score_posts, score_sentences
from quillmesh.plans.posts import DEFAULT_KEYWORD, filter_by_language, filter_by_keyword
from quillmesh.streaming.counts import RunningCounts, closed_window_counts
from quillmesh.streaming.job import StreamJob, stream_table
from quillmesh.streaming.messages import (
    RECORDS,
    read_sentiment_series,
    get_sentiment_counts,
)

# Stage names, which are also the names of their output tables, and the table schemas.
MATCHES = "matches"
SENTENCES = "sentences"
MESSAGES = "messages"
CLOSED_WINDOWS = "closed_windows"
MATCH = "post_id bigint, created_at timestamp, received_at timestamp, text string"
SENTENCE = (
    "post_id bigint, received_at timestamp, sentence_no int, n_words int, sentiment int"
)
MESSAGE = "post_id bigint, created_at timestamp, msg_key string, msg_value binary"
RECORD = "post_id bigint, created_at timestamp, text string, sentiment int"
TOPIC_MESSAGE = f"topic string, {MESSAGE}"

LATENESS = "10 minutes"
DEFAULT_TOPICS = ("cricket", "#Cricket", "good cricket", "bad #cricket")

# Posts are pre-aggregated before the shuffle, and open-window state is only about ten counts.
_OPEN_WINDOW_PARTITIONS = 4


def score_stream(
    job: StreamJob, posts: DataFrame, lexicon: Lexicon, score: Callable = score_posts
) -> DataFrame:
    """Apply ``score`` to a stream, joining per batch if the lexicon is too large to broadcast."""
    is_broadcast = lexicon.weights.is_broadcast
    return job.mapped(posts, "scored", partial(score, lexicon=lexicon), is_broadcast)


def start_keyword_filter(job: StreamJob, posts: DataFrame, keyword: str) -> None:
    """Append English posts matching ``keyword``, including redeliveries."""
    job.append(filter_by_keyword(posts, keyword).drop("lang"), MATCHES)


def start_sentence_scores(job: StreamJob, posts: DataFrame, lexicon: Lexicon) -> None:
    """Append every sentence of English posts, scored 0 (very negative) to 4 (very positive)."""
    numbered_sentences = F.transform(
        "sentences", lambda x, i: x.withField("sentence_no", i + 1)
    )
    scored_posts = score_stream(
        job, filter_by_language(posts), lexicon, score_sentences
    )
    job.append(
        scored_posts.select("post_id", "received_at", F.inline(numbered_sentences)),
        SENTENCES,
    )


def sentiment_messages(scored_posts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Encode each scored post as a message with its text as the key and sentiment as the value."""
    return scored_posts.select(
        *passthrough_cols,
        "post_id",
        "created_at",
        F.col("text").alias("msg_key"),
        encode_sentiment("sentiment").alias("msg_value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the output of :func:`sentiment_messages` into records."""
    sentiment = decode_sentiment("msg_value").alias("sentiment")
    return messages.select(
        "post_id", "created_at", F.col("msg_key").alias("text"), sentiment
    )


def start_publisher(
    job: StreamJob, posts: DataFrame, keyword: str, lexicon: Lexicon, echo: bool = False
) -> None:
    """Score English posts matching ``keyword`` and publish each as a message.

    The ``messages`` directory simulates a broker topic. With ``echo``, the first rows of each batch
    are also printed.
    """
    scored_posts = score_stream(job, filter_by_keyword(posts, keyword), lexicon)
    job.append(sentiment_messages(scored_posts), MESSAGES)
    if echo:
        published_df = decode_messages(job.follow(MESSAGES, MESSAGE)).select(
            "sentiment", "text"
        )
        job.start(
            published_df.writeStream.foreachBatch(lambda df, _: df.show(20, 100)),
            "echo",
        )


def start_monitor(
    job: StreamJob, posts: DataFrame, keyword: str, lexicon: Lexicon
) -> None:
    """Start the pipeline that aggregates sentiment for ``keyword`` into 30-minute counts.

    Its three stages publish ``messages``, decode them into ``records`` partitioned by
    ``post_date``, and maintain running ``counts``.
    """
    start_publisher(job, posts, keyword, lexicon)
    records = decode_messages(job.follow(MESSAGES, MESSAGE))
    records_with_date = records.withColumn("post_date", utc_date("created_at"))
    job.append(records_with_date, RECORDS, partition_by=["post_date"])
    get_sentiment_counts(job).start(job.follow(RECORDS, RECORD), "created_at")


def start_closed_windows(
    job: StreamJob,
    posts: DataFrame,
    keyword: str,
    lexicon: Lexicon,
    lateness: str = LATENESS,
) -> None:
    """Append each 30-minute window's final sentiment counts after the allowed ``lateness``."""
    scored_posts = score_stream(job, filter_by_keyword(posts, keyword), lexicon)
    counts = closed_window_counts(scored_posts, "created_at", ["sentiment"], lateness)
    job.append(counts, CLOSED_WINDOWS, _OPEN_WINDOW_PARTITIONS)


def read_closed_windows(job: StreamJob) -> DataFrame:
    """Read the final window counts written by :func:`start_closed_windows`."""
    return job.read(CLOSED_WINDOWS, "window_start timestamp, sentiment int, n bigint")


def get_hashtag_counts(job: StreamJob) -> RunningCounts:
    """Return the job's running post counts by 30-minute window, hashtag and sentiment."""
    return RunningCounts(job, "hashtag string, sentiment int")


def start_hashtag_counts(job: StreamJob, posts: DataFrame, lexicon: Lexicon) -> None:
    """Count every English post once for each distinct hashtag in it."""
    scored_posts = score_stream(
        job, filter_by_language(posts).filter(F.col("text").contains("#")), lexicon
    )
    post_hashtags = scored_posts.withColumn("hashtag", F.explode(hashtags("text")))
    get_hashtag_counts(job).start(post_hashtags, "created_at")


def get_topic_counts(job: StreamJob) -> RunningCounts:
    """Return the job's running post counts by 30-minute window, topic and sentiment."""
    return RunningCounts(job, "topic string, sentiment int")


def start_topic_tracking(
    job: StreamJob, posts: DataFrame, topics: Sequence[str], lexicon: Lexicon
) -> None:
    """Track a watch list of words, hashtags and phrases, writing messages and counts for each.

    The feed is read once, and a post is scored once however many ``topics`` it matches. It is then
    published to ``messages`` and counted in ``counts`` for each matching topic.
    """
    if not topics:
        raise ValueError("the watch list is empty")
    match_exprs = (
        F.when(matches_topic("text", topic), F.lit(topic))
        for topic in dict.fromkeys(topics)
    )
    tagged_posts = filter_by_language(posts).withColumn(
        "topics", F.array_compact(F.array(*match_exprs))
    )
    scored_posts = score_stream(job, tagged_posts.filter(F.size("topics") > 0), lexicon)
    post_topics = scored_posts.withColumn("topic", F.explode("topics"))
    job.append(sentiment_messages(post_topics, "topic"), MESSAGES)
    published_df = job.follow(MESSAGES, TOPIC_MESSAGE)
    decoded_df = published_df.withColumn("sentiment", decode_sentiment("msg_value"))
    get_topic_counts(job).start(decoded_df, "created_at")


def stream_keyword_filter(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Consume the whole feed and return English posts matching ``keyword``, with redeliveries."""
    job = StreamJob.catch_up_once(spark, "keyword-filter")
    start_keyword_filter(job, stream_table(spark, data_dir, "live_posts"), keyword)
    return job.read(MATCHES, MATCH)


def stream_sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole feed and return sentence-level sentiment scores for English posts."""
    job = StreamJob.catch_up_once(spark, "sentence-scores")
    posts = stream_table(spark, data_dir, "live_posts")
    start_sentence_scores(job, posts, Lexicon.load(spark, data_dir))
    return job.read(SENTENCES, SENTENCE)


def stream_sentiment_publish(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Consume the whole feed and return the published messages with hex-encoded values."""
    job = StreamJob.catch_up_once(spark, "publisher")
    posts = stream_table(spark, data_dir, "live_posts")
    start_publisher(job, posts, keyword, Lexicon.load(spark, data_dir))
    return (
        job.read(MESSAGES, MESSAGE)
        .withColumn("value_hex", F.hex("msg_value"))
        .drop("msg_value")
    )


def sentiment_monitor(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Run all three stages on the whole feed and return counts by 30-minute window and sentiment."""
    job = StreamJob.catch_up_once(spark, "monitor")
    posts = stream_table(spark, data_dir, "live_posts")
    start_monitor(job, posts, keyword, Lexicon.load(spark, data_dir))
    return read_sentiment_series(job).drop("sentiment_name")


def stream_hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole feed and return post counts by hashtag, 30-minute window and sentiment."""
    job = StreamJob.catch_up_once(spark, "hashtags")
    posts = stream_table(spark, data_dir, "live_posts")
    start_hashtag_counts(job, posts, Lexicon.load(spark, data_dir))
    return (
        get_hashtag_counts(job)
        .read()
        .select("hashtag", "window_start", "sentiment", "n")
    )


def stream_topic_tracking(
    spark: SparkSession, data_dir: str, topics: Sequence[str] = DEFAULT_TOPICS
) -> DataFrame:
    """Consume the whole feed and return post counts by topic, 30-minute window and sentiment."""
    job = StreamJob.catch_up_once(spark, "topics")
    posts = stream_table(spark, data_dir, "live_posts")
    start_topic_tracking(job, posts, topics, Lexicon.load(spark, data_dir))
    return (
        get_topic_counts(job).read().select("topic", "window_start", "sentiment", "n")
    )
