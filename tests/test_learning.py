"""Test features and shared-pass learners against Spark ML on small synthetic datasets."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from quillmesh.learning.passes import BlockDataset, shared_passes
from quillmesh.learning.sentence_model import (
    SentenceModel,
    grammar_factors,
    train_sentence_model,
)
from quillmesh.learning.text_classifier import TextClassifier
from quillmesh.learning.tuning import GridSearchResult
from tests.support import table, make_text_classifier, collect_sorted_rows


def points(spark, num_rows, seed):
    """Generate count features: the first tends to be high for label 1, the second for label 0."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(2, size=num_rows)
    counts = rng.poisson(np.where(labels[:, None], [4, 1, 2], [1, 4, 2])).astype(float)
    rows = [
        (x, y, i % 2) for i, (x, y) in enumerate(zip(counts.tolist(), labels.tolist()))
    ]
    df = table(spark, rows, "features array<double>, label int, fold int")
    return df.withColumn("features", array_to_vector(F.col("features")))


@pytest.fixture(scope="module")
def training(spark):
    return points(spark, 1500, seed=10)


@pytest.fixture(scope="module")
def data(training):
    with shared_passes(training) as dataset:
        yield dataset


@pytest.fixture
def passes_made(monkeypatch):
    """Record the result of every BlockDataset.total call made during the test."""
    pass_totals = []
    original_total = BlockDataset.total

    def record_total(self, block_fn):
        pass_totals.append(original_total(self, block_fn))
        return pass_totals[-1]

    monkeypatch.setattr(BlockDataset, "total", record_total)
    return pass_totals


def scores(df):
    return [row.score for row in df.collect()]


def test_grid_search_selects_highest_mean_score_and_first_on_ties():
    grid_result = GridSearchResult(
        ["a", "b", "c"], {2: {0: 0.75}, 0: {0: 1.0, 1: 0.0}, 1: {0: 0.5, 1: 1.0}}
    )
    assert (grid_result.best, grid_result.mean_score(1)) == ("b", 0.75)
    assert GridSearchResult(["a"], {}).best == "a"


def test_pass_runs_one_task_per_core_regardless_of_shuffle_partitions(spark):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 2 * num_cores)
    with shared_passes(points(session, 2000 * num_cores, seed=3)) as dataset:
        num_blocks, num_rows = dataset.total(lambda block: np.array([1, len(block.y)]))
    assert (num_blocks, num_rows) == (num_cores, 2000 * num_cores)


def make_vectors_df(spark, vectors):
    df = table(
        spark, [(vector,) for vector in np.asarray(vectors).tolist()], "x array<double>"
    )
    return df.select(array_to_vector(F.col("x")).alias("tfidf")).coalesce(1)


def test_saved_text_classifier_ignores_case_word_order_and_stop_words(spark, tmp_path):
    rows = [("good the", "up")] * 5 + [("bad", "down")] * 5 + [("", "flat")] * 6
    make_text_classifier(spark, rows).save(str(tmp_path / "model"))
    model = TextClassifier.load(str(tmp_path / "model"))
    texts_df = table(spark, [("GOOD  x",), ("x the\ngood",), ("the",)], "text string")
    uppercase, reordered, stop_word_only = (
        model.predict(texts_df).drop("text").collect()
    )
    assert model.labels == ["flat", "down", "up"]
    assert uppercase == reordered and (
        uppercase.prediction,
        stop_word_only.prediction,
    ) == ("up", "flat")
    assert (
        sum(uppercase.probabilities) == pytest.approx(1)
        and uppercase.probability == uppercase.probabilities[2]
    )


def test_text_classifier_handles_single_label(spark):
    model = make_text_classifier(spark, [("a", "only"), ("b", "only")])
    actual = model.predict(table(spark, [("c",)], "text string")).first()
    assert (actual.prediction, actual.probabilities) == ("only", [1.0])


def test_grammar_factors_reflect_negation_emphasis_and_contrast(spark):
    words = F.lit("fun but not very good so bad".split())
    assert spark.range(1).select(grammar_factors(words)).first()[0] == [
        0.25,
        1,
        1,
        -1,
        -2,
        1,
        2,
    ]


def test_sentence_model_applies_grammar_to_words_trained_without_modifiers(
    spark, tmp_path
):
    examples = [(["good"], 3), (["bad"], 1), (["the", "pitch"], 2)] * 30
    train_sentence_model(
        table(spark, examples, "words array<string>, label int"), f"{tmp_path}/m"
    )
    texts = ["Never bad", "not very good", "Bad. Very GOOD! The pitch"]
    texts += ["?", "not. bad", "good but bad"]
    posts_df = table(spark, enumerate(texts), "n int, text string")
    scored_df = SentenceModel(spark, f"{tmp_path}/m").score(posts_df)
    expected = [([3], 3), ([0], 0), ([1, 4, 2], 4), ([], 2), ([2, 1], 2), ([1], 1)]
    assert [row[2:] for row in collect_sorted_rows(scored_df)] == expected
