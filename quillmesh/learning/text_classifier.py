"""Multinomial logistic regression on hashed token counts, from a ``text`` to a string ``label``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmesh.learning.multinomial import fit_multinomial, held_out_confusion_matrices
from quillmesh.learning.passes import sparse_passes
from quillmesh.learning.tuning import (
    ParamGrid,
    ParamMap,
    GridSearchResult,
    expand_param_grid,
    training_set,
)
from quillmesh.session import run_in_parallel

ITERATIONS = 10


def build_tokenizer_stages(stop_words: Collection[str]) -> list[Transformer]:
    """Build stages that lowercase ``text``, split it on whitespace and remove stop words."""
    return [
        RegexTokenizer(inputCol="text", outputCol="_words"),
        StopWordsRemover(
            inputCol="_words",
            outputCol="_tokens",
            stopWords=list(stop_words),
            caseSensitive=True,
        ),
    ]


def hash_tokens(df: DataFrame, tokens_col: str, num_buckets: int) -> DataFrame:
    """Add the non-empty hash ``buckets`` in ascending order and their token ``counts``."""
    hashed_df = HashingTF(
        inputCol=tokens_col, outputCol="_vector", numFeatures=num_buckets
    ).transform(df)
    vector = F.unwrap_udt("_vector")
    columns = {
        "buckets": vector["indices"],
        "counts": vector["values"].cast("array<int>"),
    }
    return hashed_df.withColumns(columns).drop("_vector")


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. The tokenizer and label names are included and saved with it."""

    stages: PipelineModel

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        """Load a classifier written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the classifier to a new path."""
        if not self.labels:
            raise ValueError("there were no labelled texts to learn from")
        self.stages.save(path)

    @property
    def labels(self) -> list[str]:
        """The training labels, ordered by descending frequency, then alphabetically."""
        stages = self.stages.stages
        return list(stages[-1].getLabels()) if stages else []

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probabilities`` of all :attr:`labels`, ``prediction`` and its ``probability``.

        The ``text`` column must not be null. ``df`` may be a streaming DataFrame. A classifier
        trained on an empty dataset predicts null.
        """
        if not self.labels:
            return df.selectExpr(
                "*",
                "CAST(array() AS array<double>) AS probabilities",
                "CAST(NULL AS string) AS prediction",
                "CAST(NULL AS double) AS probability",
            )
        probabilities = vector_to_array(F.col("_probabilities"))
        return self.stages.transform(df).select(
            *df.columns,
            probabilities.alias("probabilities"),
            "prediction",
            F.array_max(probabilities).alias("probability"),
        )


def _counts_column(num_buckets: int) -> str:
    return f"_counts_{num_buckets}"


def _build_hashing_tf(num_buckets: int) -> HashingTF:
    return HashingTF(
        inputCol="_tokens",
        outputCol=_counts_column(num_buckets),
        numFeatures=num_buckets,
    )


def _build_logistic_regression(params: ParamMap) -> LogisticRegression:
    return LogisticRegression(
        family="multinomial",
        maxIter=ITERATIONS,
        regParam=params["regularisation"],
        featuresCol=_counts_column(params["buckets"]),
        labelCol="_label",
        rawPredictionCol="_margins",
        probabilityCol="_probabilities",
        predictionCol="_predicted",
    )


def _weighted_f1(confusion: np.ndarray) -> float:
    """Compute the support-weighted F1 from a confusion matrix with actual labels as rows."""
    actual = confusion.sum(axis=1)
    predicted = confusion.sum(axis=0)
    f1 = 2 * confusion.diagonal() / np.maximum(actual + predicted, 1)
    return float(np.average(f1, weights=actual))


def _cross_validate(
    df: DataFrame, param_maps: Sequence[ParamMap], num_classes: int
) -> GridSearchResult:
    """Cross-validate all param maps. Fits that use the same feature column share each pass."""
    fold_sizes = dict(df.groupBy("fold").count().collect())
    trials = defaultdict(list)
    for param_idx, fold in product(
        range(len(param_maps)), sorted(fold_sizes) if len(fold_sizes) > 1 else []
    ):
        trials[_counts_column(param_maps[param_idx]["buckets"])].append(
            (param_idx, fold)
        )

    def fit_and_evaluate(counts_col: str) -> np.ndarray:
        param_indices, held_out_folds = zip(*trials[counts_col])
        reg_params = [
            param_maps[param_idx]["regularisation"] for param_idx in param_indices
        ]
        with sparse_passes(df, counts_col, "_label") as dataset:
            models = fit_multinomial(
                dataset, num_classes, held_out_folds, reg_params, ITERATIONS
            )
            return held_out_confusion_matrices(dataset, held_out_folds, models)

    scores: dict[int, dict[int, float]] = defaultdict(dict)
    for counts_col, matrices in zip(
        trials, run_in_parallel(df.sparkSession, fit_and_evaluate, trials)
    ):
        for (param_idx, fold), confusion in zip(trials[counts_col], matrices):
            scores[param_idx][fold] = _weighted_f1(confusion)
    return GridSearchResult(param_maps, dict(scores), fold_sizes)


def train_text_classifier(
    labelled_df: DataFrame,
    tokenizer: Sequence[Transformer],
    grid: ParamGrid,
    folds: int = 6,
) -> tuple[TextClassifier, GridSearchResult]:
    """Train a classifier that predicts ``label`` from ``text``; neither may be null.

    ``tokenizer`` is a list of stages that turn ``text`` into the array ``_tokens``. If the ``grid``
    of ``buckets`` and ``regularisation`` has several combinations, the best is selected by weighted
    F1 over random, equal-sized ``folds``. Texts are tokenised once and hashed once per bucket count.
    """
    param_maps = expand_param_grid(grid)
    hashing_stages = [_build_hashing_tf(num_buckets) for num_buckets in grid["buckets"]]
    hashed_df = PipelineModel([*tokenizer, *hashing_stages]).transform(labelled_df)
    features_df = hashed_df.select(
        "label", *(stage.getOutputCol() for stage in hashing_stages)
    )
    with training_set(features_df, folds=folds) as train_df:
        indexer = StringIndexer(inputCol="label", outputCol="_label").fit(train_df)
        indexed_df, search_result = indexer.transform(train_df), GridSearchResult(
            param_maps, {}
        )
        if not indexer.labels:
            return TextClassifier(PipelineModel([])), search_result
        if len(param_maps) > 1:
            search_result = _cross_validate(indexed_df, param_maps, len(indexer.labels))
        model = _build_logistic_regression(search_result.best).fit(indexed_df)
    label_decoder = IndexToString(
        inputCol="_predicted", outputCol="prediction", labels=indexer.labels
    )
    stages = [
        *tokenizer,
        _build_hashing_tf(search_result.best["buckets"]),
        model,
        label_decoder,
    ]
    return TextClassifier(PipelineModel(stages)), search_result
