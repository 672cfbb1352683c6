"""Batch jobs over ``live_posts`` (one row per post delivery) and filters shared with streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.functions.messages import NEUTRAL
from quillmesh.functions.text import matches_topic
from quillmesh.functions.times import HALF_HOUR, window_start
from quillmesh.operators.lexicon import Lexicon
from quillmesh.operators.ordering import top_k_per_group
from quillmesh.operators.sentiment import score_posts
from quillmesh.scratch import materialize, new_scratch_path
from quillmesh.sources.keyed_tables import UpsertTable
from quillmesh.sources.tables import read_table, read_texts

DEFAULT_KEYWORD = "cricket"


def filter_by_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Return posts with non-null text whose language code exactly matches ``lang``."""
    return posts.filter((F.col("lang") == lang) & F.col("text").isNotNull())


def filter_by_keyword(posts: DataFrame, keyword: str, lang: str = "en") -> DataFrame:
    """Return posts in ``lang`` that match a word, a hashtag, or all terms of a phrase."""
    return filter_by_language(posts, lang).filter(matches_topic("text", keyword))


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the row with the earliest ``received_at``."""
    return top_k_per_group(posts, ["post_id"], ["received_at"], 1).drop("position")


def post_scores(path: str) -> UpsertTable:
    """Return the upsert table of sentiment scores, keyed by ``post_id``."""
    schema = "post_id bigint, created_at timestamp, n_sentences int, sentiment int"
    return UpsertTable(path, schema, key=("post_id",))


def run_backfill(posts: DataFrame, lexicon: Lexicon, output: str) -> DataFrame:
    """Score all English posts and upsert the results, skipping unchanged rows."""
    table = post_scores(output)
    table.upsert_changes(
        score_posts(filter_by_language(deduplicate_posts(posts)), lexicon)
    )
    return table.read(posts.sparkSession)


def post_sentiment_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill sentiment scores for all English posts, for example after a lexicon change."""
    posts = read_table(spark, data_dir, "live_posts")
    output = output or new_scratch_path(spark, "post-scores")
    return run_backfill(posts, Lexicon.load(spark, data_dir), output)


def sentiment_shift(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Aggregate keyword sentiment per 30-minute window, with its ``shift`` from the prior one."""
    posts = filter_by_keyword(read_texts(spark, data_dir, "live_posts"), keyword)
    sentiment = F.col("sentiment")
    window_stats = materialize(
        score_posts(posts, Lexicon.load(spark, data_dir))
        .groupBy(window_start("created_at").alias("window_start"))
        .agg(
            F.count("*").alias("n"),
            F.avg(sentiment).alias("mean_sentiment"),
            (F.count_if(sentiment < NEUTRAL) / F.count("*")).alias("negative_share"),
            (F.count_if(sentiment > NEUTRAL) / F.count("*")).alias("positive_share"),
        )
    )
    previous_stats = window_stats.select(
        (F.col("window_start") + HALF_HOUR).alias("window_start"),
        F.col("mean_sentiment").alias("mean_before"),
    )
    shift = F.col("mean_sentiment") - F.col("mean_before")
    return window_stats.join(previous_stats, "window_start", "left").select(
        *window_stats.columns, shift.alias("shift")
    )
