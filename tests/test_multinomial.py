"""Test shared-pass multinomial regression against separate Spark ML fits on synthetic data."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quillmesh.learning.multinomial import fit_multinomial, held_out_confusion_matrices
from quillmesh.learning.passes import sparse_passes

HELD_OUT, PENALTIES = (0, 2), (0.01, 0.1)


def make_sparse_features_df(spark, counts, labels):
    rows = [
        (
            Vectors.sparse(len(x), {i: n for i, n in enumerate(x) if n}),
            float(y),
            row_index % 3,
        )
        for row_index, (x, y) in enumerate(zip(counts, labels))
    ]
    return spark.createDataFrame(rows, ["features", "label", "fold"]).coalesce(2)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    counts = rng.poisson(0.3, (600, 12))
    counts[:, 4], counts[:20] = 0, 0
    labels = (counts @ rng.normal(size=(12, 3)) + rng.gumbel(size=(600, 3))).argmax(
        axis=1
    )
    cached_df = make_sparse_features_df(spark, counts.tolist(), labels).cache()
    yield cached_df
    cached_df.unpersist()


@pytest.mark.parametrize(("iterations", "tolerance"), [(10, 1e-2), (60, 1e-5)])
def test_coefficients_and_confusion_matrices_match_separate_fits(
    rows, iterations, tolerance
):
    with sparse_passes(rows, "features", "label") as dataset:
        fits = fit_multinomial(dataset, 3, HELD_OUT, PENALTIES, iterations)
        confusion_matrices = held_out_confusion_matrices(dataset, HELD_OUT, fits)
    for fold, penalty, fit, confusion in zip(
        HELD_OUT, PENALTIES, fits, confusion_matrices
    ):
        estimator = LogisticRegression(maxIter=iterations, regParam=penalty, tol=1e-10)
        model = estimator.fit(rows.filter(F.col("fold") != fold))
        expected = np.vstack(
            [model.coefficientMatrix.toArray().T, model.interceptVector.toArray()]
        )
        assert fit == pytest.approx(expected, abs=tolerance)
        expected_confusion = np.zeros((3, 3))
        for row in rows.filter(F.col("fold") == fold).collect():
            expected_confusion[
                int(row.label), (row.features.toArray() @ fit[:-1] + fit[-1]).argmax()
            ] += 1
        assert confusion.tolist() == expected_confusion.tolist()


@pytest.mark.parametrize(
    ("labels", "expected"), [([0] * 6, [[2]]), ([0, 1, 1, 1, 1, 1], [[0, 1], [0, 1]])]
)
def test_predicts_majority_training_label_for_all_zero_features(
    spark, labels, expected
):
    with sparse_passes(
        make_sparse_features_df(spark, [[0, 0]] * 6, labels), "features", "label"
    ) as dataset:
        fits = fit_multinomial(dataset, len(expected), [0], [0.1], 10)
        assert held_out_confusion_matrices(dataset, [0], fits).tolist() == [expected]
