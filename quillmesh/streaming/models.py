"""Streaming inference on ``live_posts`` with saved models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quillmesh.learning.sentence_model import SentenceModel
from quillmesh.learning.text_classifier import TextClassifier
from quillmesh.operators.lexicon import Lexicon
from quillmesh.plans import sentences
from quillmesh.plans.posts import DEFAULT_KEYWORD, filter_by_language, filter_by_keyword
from quillmesh.plans.tweet_models import train_basic_model
from quillmesh.plans.tweets import filter_labelled_tweets
from quillmesh.scratch import new_scratch_path
from quillmesh.sources.snapshots import get_or_create_snapshot
from quillmesh.sources.tables import read_texts
from quillmesh.streaming.job import StreamJob, stream_table

MODEL = "model"
PREDICTIONS = "predictions"
SCORES = "scores"

_PREDICTION_SCHEMA = """
    post_id bigint, received_at timestamp, text string, prediction string, probability double
"""
_SCORE_SCHEMA = """
    post_id bigint, created_at timestamp, received_at timestamp, text string,
    sentence_scores array<int>, sentiment int
"""


def load_or_train_model(
    job: StreamJob, train_fn: Callable[[], TextClassifier]
) -> TextClassifier:
    """Load the job's saved model, calling ``train_fn`` to create it on the first run only."""
    return TextClassifier.load(
        get_or_create_snapshot(
            job.spark, job.path(MODEL), lambda path: train_fn().save(path)
        )
    )


def load_or_train_tweet_model(
    job: StreamJob, data_dir: str, lexicon: Lexicon
) -> TextClassifier:
    """Load the job's classifier, training it on the labelled tweets in ``data_dir`` if needed."""

    def train() -> TextClassifier:
        tweets = filter_labelled_tweets(
            read_texts(job.spark, data_dir, "airline_tweets")
        )
        return train_basic_model(tweets, lexicon)

    return load_or_train_model(job, train)


def start_predictions(job: StreamJob, posts: DataFrame, model: TextClassifier) -> None:
    """Append the predicted label and its probability for each English post."""
    english_posts = filter_by_language(posts).select("post_id", "received_at", "text")
    job.append(model.predict(english_posts).drop("probabilities"), PREDICTIONS)


def read_predictions(job: StreamJob) -> DataFrame:
    """Read the predictions written by :func:`start_predictions`."""
    return job.read(PREDICTIONS, _PREDICTION_SCHEMA)


def start_sentence_model_scores(
    job: StreamJob, posts: DataFrame, keyword: str, model: str
) -> None:
    """Score English posts matching ``keyword`` with a saved sentence model and append them.

    Redelivered posts are not deduplicated. The first run snapshots the ``model`` directory, so
    scores stay consistent across restarts.
    """

    def copy_model(path: str) -> None:
        job.spark.read.parquet(model).write.parquet(path)

    saved_model = SentenceModel(
        job.spark, get_or_create_snapshot(job.spark, job.path(MODEL), copy_model)
    )
    matched_posts = filter_by_keyword(posts, keyword).drop("lang")
    job.append(
        job.mapped(
            matched_posts, "scored", saved_model.score, saved_model.weights.is_broadcast
        ),
        SCORES,
    )


def read_sentence_model_scores(job: StreamJob) -> DataFrame:
    """Read the scores written by :func:`start_sentence_model_scores`."""
    return job.read(SCORES, _SCORE_SCHEMA)


def stream_model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all English posts in the feed with the model trained on labelled tweets."""
    job = StreamJob.catch_up_once(spark, "post-predictions")
    model = load_or_train_tweet_model(job, data_dir, Lexicon.load(spark, data_dir))
    start_predictions(job, stream_table(spark, data_dir, "live_posts"), model)
    return read_predictions(job)


def stream_pretrained_sentiment(
    spark: SparkSession,
    data_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    model: str | None = None,
) -> DataFrame:
    """Return all English posts matching ``keyword``, each with its highest sentence score (0 to 4).

    If a saved ``model`` is given, only the feed is read. Otherwise, the training job runs first.
    """
    if model is None:
        training_dir = new_scratch_path(spark, "sentence-model")
        if sentences.sentence_model_training(spark, data_dir, training_dir).isEmpty():
            raise ValueError("there were no labelled texts to learn from")
        model = f"{training_dir}/{sentences.MODEL}"
    job = StreamJob.catch_up_once(spark, "sentence-model-scores")
    start_sentence_model_scores(
        job, stream_table(spark, data_dir, "live_posts"), keyword, model
    )
    return read_sentence_model_scores(job)
