"""Train, tune and evaluate sentiment classifiers on ``airline_tweets``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.learning.text_classifier import (
    TextClassifier,
    build_tokenizer_stages,
    train_text_classifier,
)
from quillmesh.learning.tuning import GridSearchResult
from quillmesh.operators.lexicon import Lexicon
from quillmesh.operators.metrics import (
    LABEL_METRIC_NAMES,
    label_metrics,
    weighted_metrics,
)
from quillmesh.operators.sampling import TRAIN, assign_split
from quillmesh.plans.tweets import (
    CROWD_LABEL,
    HASH_BUCKETS,
    filter_labelled_tweets,
    read_tweet_csv,
    filter_tweets_with_text,
)
from quillmesh.scratch import materialize, store
from quillmesh.sources import filesystem
from quillmesh.sources.files import MALFORMED
from quillmesh.sources.reports import write_text_report
from quillmesh.sources.tables import read_texts, write_with_quarantine

BASIC_GRID = {"buckets": (HASH_BUCKETS,), "regularisation": (0.001,)}
TUNING_GRID = {"buckets": (10, 100, 1000), "regularisation": (0.01, 0.1)}
FOLDS = 6
SEED = 100

_GRID_RESULT_SCHEMA = """
    buckets int, regularisation double, fold int, n_rows bigint,
    f1 double, mean_f1 double, is_best boolean
"""


def train_basic_model(tweets: DataFrame, lexicon: Lexicon) -> TextClassifier:
    """Train the untuned baseline on labelled tweets (1,000 hash buckets, regularisation 0.001)."""
    model, _ = train_text_classifier(
        tweets, build_tokenizer_stages(lexicon.stop_words), BASIC_GRID
    )
    return model


def train_tuned_model(
    tweets: DataFrame, lexicon: Lexicon
) -> tuple[TextClassifier, GridSearchResult]:
    """Run a cross-validated grid search, then refit the best model on all labelled input tweets."""
    return train_text_classifier(
        tweets, build_tokenizer_stages(lexicon.stop_words), TUNING_GRID, FOLDS
    )


def compute_metric_rows(predictions: DataFrame) -> DataFrame:
    """Return metrics as ``metric``, ``label`` ("all" for overall), ``support`` and ``value``."""
    per_label = label_metrics(predictions, "label", "prediction")
    per_label = materialize(
        per_label.withColumn("label", F.col("label").cast("string"))
    )
    overall = weighted_metrics(per_label).withColumnRenamed("n", "support")
    overall = overall.withColumn("label", F.lit("all"))
    id_columns = ["label", "support"]
    metrics = per_label.unpivot(id_columns, list(LABEL_METRIC_NAMES), "metric", "value")
    metrics = metrics.unionByName(overall.unpivot(id_columns, None, "metric", "value"))
    return metrics.select("metric", *id_columns, "value")


def write_metric_report(predictions: DataFrame, path: str) -> DataFrame:
    """Write the metrics from :func:`compute_metric_rows` as a text report and return them."""
    metrics = compute_metric_rows(predictions)
    line = F.format_string("%s (%s): %s", "metric", "label", "value")
    write_text_report(metrics, line, ["metric", "label"], path)
    return metrics


def run_sentiment_report(
    spark: SparkSession, tweets_csv: str, output: str, lexicon: Lexicon
) -> DataFrame:
    """Tune a sentiment model on a tweet CSV and report its training metrics.

    Writes ``tweets``, ``predictions`` and a text ``report`` under ``output``, quarantining rows
    that are malformed or lack text or a label. Metrics are computed on the training set;
    see :func:`tweet_holdout_predictions` for predictions on held-out data.
    """
    filesystem.require_path_absent(spark, output)
    raw_rows = read_tweet_csv(spark, tweets_csv)
    is_valid = (
        F.col("text").isNotNull()
        & F.col(CROWD_LABEL).isNotNull()
        & F.col(MALFORMED).isNull()
    )
    valid_rows, _ = write_with_quarantine(raw_rows, is_valid, f"{output}/tweets")
    tweets = filter_labelled_tweets(valid_rows).select("tweet_id", "text", "label")

    model, _ = train_tuned_model(tweets, lexicon)
    predictions = store(model.predict(tweets), "predictions", f"{output}/predictions")
    return write_metric_report(predictions, f"{output}/report")


def tweet_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's class probabilities and prediction for every tweet with text."""
    tweets = read_texts(spark, data_dir, "airline_tweets")
    model = train_basic_model(
        filter_labelled_tweets(tweets), Lexicon.load(spark, data_dir)
    )
    return model.predict(
        filter_tweets_with_text(tweets).select("tweet_id", "text", "label")
    ).drop("probability")


def tweet_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted F1 for the six parameter sets on each of six folds, flagging the best set."""
    tweets = filter_labelled_tweets(read_texts(spark, data_dir, "airline_tweets"))
    _, search_result = train_tuned_model(tweets, Lexicon.load(spark, data_dir))
    rows = [
        {
            **search_result.settings[param_index],
            "fold": fold,
            "n_rows": search_result.fold_sizes[fold],
            "f1": f1,
            "mean_f1": search_result.mean_score(param_index),
            "is_best": param_index == search_result.best_number,
        }
        for param_index, fold_scores in search_result.scores.items()
        for fold, f1 in fold_scores.items()
    ]
    return spark.createDataFrame(rows, _GRID_RESULT_SCHEMA)


def tweet_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a model on 70% of the tweet IDs and return predictions for all labelled tweets."""
    tweets = filter_labelled_tweets(read_texts(spark, data_dir, "airline_tweets"))
    tweets = tweets.withColumn("role", assign_split(["tweet_id"], SEED))
    train_tweets = tweets.filter(F.col("role") == TRAIN)
    model, search_result = train_tuned_model(
        train_tweets, Lexicon.load(spark, data_dir)
    )
    best_param_columns = [
        F.lit(value).alias(name) for name, value in search_result.best.items()
    ]
    predictions = model.predict(tweets)
    return predictions.select(
        "tweet_id", "label", "role", "prediction", "probability", *best_param_columns
    )


def airline_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of crowdsourced labels and baseline predictions per airline."""
    tweets = filter_labelled_tweets(read_texts(spark, data_dir, "airline_tweets"))
    model = train_basic_model(tweets, Lexicon.load(spark, data_dir))
    predictions = model.predict(tweets.dropna(subset="airline"))
    confusion_counts = predictions.groupBy(
        "airline", F.col("label").alias("truth"), "prediction"
    ).count()

    def count_label_matches(*columns: str) -> Column:
        matches_label = F.forall(
            F.array(*columns), lambda value: value == F.col("label")
        )
        return F.sum(F.when(matches_label, F.col("count")).otherwise(0))

    return (
        confusion_counts.withColumn(
            "label", F.explode(F.lit(model.labels).cast("array<string>"))
        )
        .groupBy("airline", "label")
        .agg(
            count_label_matches("truth").alias("n_labelled"),
            count_label_matches("prediction").alias("n_predicted"),
            count_label_matches("truth", "prediction").alias("n_agree"),
            (count_label_matches("prediction") / F.sum("count")).alias(
                "predicted_share"
            ),
        )
    )
