"""Test classification metrics against worked examples, brute force and Spark ML's evaluators."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from quillmesh.operators import metrics
from tests.support import pairwise_roc_auc, table, collect_sorted_rows

PREDICTIONS_SCHEMA = "label double, prediction double"


def test_label_metrics_match_worked_example(spark):
    pairs = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 1), (1, 0), (2, 0)]
    df = table(spark, [*pairs, (None, 1), (1, None)], PREDICTIONS_SCHEMA)
    per_label_df = metrics.label_metrics(df, "label", "prediction")
    assert sorted(map(tuple, per_label_df.collect())) == [
        pytest.approx((0, 4, 0.6, 0.75, 0.5, 2 / 3)),
        pytest.approx((1, 3, 2 / 3, 2 / 3, 0.2, 2 / 3)),
        (2, 1, 0, 0, 0, 0),
    ]
    overall = metrics.weighted_metrics(per_label_df).first()
    assert tuple(overall) == pytest.approx(
        (8, 0.625, 0.55, 0.625, 0.325, 0.583333), abs=1e-6
    )
    assert overall.weighted_f1 == pytest.approx(
        MulticlassClassificationEvaluator().evaluate(df.dropna())
    )


def test_roc_and_pr_auc_for_hard_predictions(spark):
    df = table(
        spark, [(1, 1)] * 3 + [(1, 0), (0, 1), (0, 1), (0, 0)], PREDICTIONS_SCHEMA
    )
    positive = F.col("label") == 1
    predicted = F.col("prediction") == 1
    actual = metrics.binary_prediction_metrics(df, positive, predicted).first()
    assert tuple(actual) == pytest.approx(
        (3, 2, 1, 1, 4 / 7, 0.541667, 0.596429), abs=1e-6
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", metricName="areaUnderPR"
    )
    assert actual.pr_area == pytest.approx(evaluator.evaluate(df))
    single_class = metrics.binary_prediction_metrics(
        df.filter(~positive), positive, predicted
    ).first()
    assert single_class.roc_area is None and single_class.pr_area is None


@pytest.fixture(scope="module")
def scores():
    """Generate labels and scores, with about a third of the scores tied."""
    rng = np.random.default_rng(8)
    labels = rng.random(30_000) < 0.8
    return labels, np.where(
        rng.random(30_000) < 1 / 3, 0.5, rng.normal(labels.astype(float))
    )


def make_scores_df(spark, labels, values):
    return table(
        spark, zip(labels.tolist(), values.tolist()), "positive boolean, score double"
    )


def test_roc_area_matches_pairwise_auc(spark, scores):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    labels, values = (column[:3_000] for column in scores)
    invalid_df = make_scores_df(
        session, np.array([True, None]), np.array([np.nan, 1.0])
    )
    df = make_scores_df(session, labels, values).union(invalid_df)
    actual = metrics.roc_area(df, "score", F.col("positive")).first()
    expected = (labels.sum(), (~labels).sum(), pairwise_roc_auc(labels, values))
    assert tuple(actual) == pytest.approx(expected, rel=1e-12)


def test_roc_curve_thresholds_and_rates(spark, scores):
    labels, values = scores
    df = make_scores_df(spark, labels, values)
    curve = collect_sorted_rows(
        metrics.estimate_roc_curve(df, "score", F.col("positive"))
    )
    assert [row[0] for row in curve] == list(range(1, 101))
    assert curve[-1] == (100, values.min(), 1.0, 1.0)
    for point, threshold, tpr, fpr in curve:
        assert threshold in values
        assert (
            (values > threshold).sum() - 10
            <= 300 * point
            <= (values >= threshold).sum() + 10
        )
        assert tpr == pytest.approx((values[labels] >= threshold).mean())
        assert fpr == pytest.approx((values[~labels] >= threshold).mean())
    assert metrics.estimate_roc_curve(
        df.filter("positive"), "score", F.col("positive")
    ).isEmpty()
