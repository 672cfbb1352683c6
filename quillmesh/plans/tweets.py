"""Load, tokenise and evaluate labels for ``airline_tweets`` (one row per crowd annotation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.functions.text import remove_stop_words, tokenize
from quillmesh.learning.text_classifier import hash_tokens
from quillmesh.operators.lexicon import Lexicon
from quillmesh.operators.metrics import (
    confusion_counts,
    label_metrics,
    roc_area,
    weighted_metrics,
)
from quillmesh.operators.sentiment import score_posts
from quillmesh.operators.vocabulary import index_labels
from quillmesh.sources import schemas
from quillmesh.sources.files import MALFORMED, line_separator_of, read_csv
from quillmesh.sources.tables import read_table, read_texts, write_with_quarantine

CROWD_LABEL = "airline_sentiment"
EXPERT_LABEL = "airline_sentiment_gold"
HASH_BUCKETS = 1000


def read_tweet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the 15-column tweet CSV (LF or CRLF), preserving values, including multiline ones."""
    return read_csv(
        spark,
        path,
        f"{schemas.AIRLINE_TWEETS}, {MALFORMED} string",
        multi_line=True,
        line_separator=line_separator_of(spark, path),
        keep_empty_strings=True,
    )


def filter_tweets_with_text(tweets: DataFrame) -> DataFrame:
    """Return tweets with non-null text, renaming the crowd label column to ``label``."""
    return tweets.filter(F.col("text").isNotNull()).withColumnRenamed(
        CROWD_LABEL, "label"
    )


def filter_labelled_tweets(tweets: DataFrame) -> DataFrame:
    """Return tweets with non-null ``text`` and ``label``."""
    return filter_tweets_with_text(tweets).filter(F.col("label").isNotNull())


def load_tweets(spark: SparkSession, tweets_csv: str, output: str) -> DataFrame:
    """Load the tweet CSV into a typed table, quarantining malformed rows and rows with null text."""
    is_valid = F.col("text").isNotNull() & F.col(MALFORMED).isNull()
    tweets = read_tweet_csv(spark, tweets_csv)
    valid_df, _ = write_with_quarantine(tweets, is_valid, output)
    return valid_df.drop(MALFORMED)


def tweets_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annotations with null text, which text models cannot use."""
    tweets = read_table(spark, data_dir, "airline_tweets").filter(
        F.col("text").isNull()
    )
    return tweets.select(
        "tweet_id", "airline", CROWD_LABEL, "user_name", "tweet_created"
    )


def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's lowercase tokens without stop words, keeping mentions and punctuation."""
    stop_words = Lexicon.load(spark, data_dir).stop_words
    return (
        filter_tweets_with_text(read_texts(spark, data_dir, "airline_tweets"))
        .withColumn("tokens", tokenize("text"))
        .withColumn("kept", remove_stop_words("tokens", stop_words))
        .select(
            "tweet_id",
            F.size("tokens").alias("n_tokens"),
            F.array_join("kept", " ").alias("kept"),
            F.size("kept").alias("n_kept"),
        )
    )


def tweet_hashed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's classifier features: sparse token counts over 1,000 hash buckets."""
    tokens = remove_stop_words(
        tokenize("text"), Lexicon.load(spark, data_dir).stop_words
    )
    tweets = filter_tweets_with_text(
        read_texts(spark, data_dir, "airline_tweets")
    ).withColumn("tokens", tokens)
    hashed_df = hash_tokens(tweets, "tokens", HASH_BUCKETS)
    return hashed_df.select(
        "tweet_id", "text", F.size("tokens").alias("n_tokens"), "buckets", "counts"
    )


def tweet_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled tweet with its label index; the most frequent label has index 0."""
    tweets = filter_labelled_tweets(read_table(spark, data_dir, "airline_tweets"))
    return index_labels(tweets.select("tweet_id", "label"), "label")


def sentiment_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for crowd labels, using expert labels as ground truth."""
    return label_metrics(
        read_table(spark, data_dir, "airline_tweets"), EXPERT_LABEL, CROWD_LABEL
    )


def sentiment_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of accuracy and support-weighted metrics for crowd versus expert labels."""
    return weighted_metrics(sentiment_label_metrics(spark, data_dir))


def roc_area_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of crowd confidence as a predictor of expert agreement."""
    tweets = read_table(spark, data_dir, "airline_tweets")
    labels_match = F.col(CROWD_LABEL) == F.col(EXPERT_LABEL)
    return roc_area(tweets, "airline_sentiment_confidence", labels_match)


def lexicon_sentiment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the streaming jobs' lexicon scorer against crowd labels."""
    tweets = filter_labelled_tweets(read_texts(spark, data_dir, "airline_tweets"))
    scored_df = score_posts(tweets, Lexicon.load(spark, data_dir))
    return confusion_counts(scored_df, "label", "sentiment")
