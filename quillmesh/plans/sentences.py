"""Train and evaluate the sentence model on ``rated_sentences`` (one row per human rating)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.functions.messages import VERY_NEGATIVE, VERY_POSITIVE
from quillmesh.functions.text import words
from quillmesh.learning.sentence_model import SentenceModel, train_sentence_model
from quillmesh.operators.sampling import TEST, TRAIN, assign_split
from quillmesh.plans.tweet_models import write_metric_report
from quillmesh.scratch import new_scratch_path, store
from quillmesh.sources import filesystem
from quillmesh.sources.tables import read_texts, write_with_quarantine

MODEL = "model"
SEED = 100


def run_sentence_training(
    rated_sentences: DataFrame, output: str, seed: int = SEED
) -> DataFrame:
    """Train, save and evaluate the sentence model using a 70:30 train/test split.

    Writes ``sentences``, the ``model``, ``predictions`` for all valid rows, and a text ``report``
    on the test set under ``output``. Rows that lack words or a rating from 0 to 4 are quarantined.
    Each text is treated as one sentence, and identical word sequences share the same split.
    """
    spark = rated_sentences.sparkSession
    filesystem.require_path_absent(spark, output)
    is_valid = F.col("sentiment").between(VERY_NEGATIVE, VERY_POSITIVE) & (
        F.size(words("text")) > 0
    )
    valid_rows, _ = write_with_quarantine(
        rated_sentences, is_valid, f"{output}/sentences"
    )
    sentences = (
        valid_rows.withColumns({"label": F.col("sentiment"), "words": words("text")})
        .withColumn("text", F.array_join("words", " "))
        .withColumn("role", assign_split(["text"], seed))
    )
    train_sentence_model(sentences.filter(F.col("role") == TRAIN), f"{output}/{MODEL}")

    scored = SentenceModel(spark, f"{output}/{MODEL}").score(sentences)
    predictions = scored.selectExpr(
        "sentence_id", "label", "role", "sentiment AS prediction"
    )
    saved_predictions = store(predictions, "predictions", f"{output}/predictions")
    write_metric_report(
        saved_predictions.filter(F.col("role") == TEST), f"{output}/report"
    )
    return saved_predictions


def sentence_model_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, evaluate and save a sentence model that can be used to score the post stream."""
    rated_sentences = read_texts(spark, data_dir, "rated_sentences")
    return run_sentence_training(
        rated_sentences, output or new_scratch_path(spark, "sentence-model")
    )
