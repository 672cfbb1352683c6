"""A sentence sentiment model (scale 0 to 4) that handles negation, intensifiers and contrast.

Plain word weights score "not good" as "good" plus "not". This model derives a multiplier for each
word from the sentence's grammar (Taboada et al., "Lexicon-based methods for sentiment analysis",
2011), and a sparse linear regression on human ratings learns one weight per word. A word that was
never negated in the training data is therefore still scored correctly under negation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillmesh.functions.messages import NEUTRAL
from quillmesh.functions.text import let
from quillmesh.learning.tuning import training_set
from quillmesh.operators.dictionary import TermDictionary
from quillmesh.operators.sentiment import weigh_sentences

# English words that negate the next word, intensify it, or down-weight all preceding words.
NEGATIONS = ("hardly", "never", "no", "nor", "not", "without")
INTENSIFIERS = ("extremely", "really", "so", "too", "very")
CONTRASTS = ("but", "however", "yet")
_EMPHASIS, _CONCESSION = 2.0, 0.25

_NUM_HASH_BUCKETS = 1 << 18
_ITERATIONS = 30

# Regularisation per weight, in units of one sentence's error, so rare words need strong evidence.
_PENALTY = 1.5


def grammar_factors(sentence: Column) -> Column:
    """Return the weight multiplier for each word in a sentence."""

    def compute_factors(words: Column, last_contrast_pos: Column) -> Column:
        def compute_word_factor(_: Column, pos: Column) -> Column:
            is_intensified = F.coalesce(
                F.get(words, pos - 1).isin(*INTENSIFIERS), F.lit(False)
            )
            is_negated = F.get(words, pos - 1 - is_intensified.cast("int")).isin(
                *NEGATIONS
            )
            return (
                F.when(is_negated, -1.0).otherwise(1.0)
                * F.when(is_intensified, _EMPHASIS).otherwise(1.0)
                * F.when(pos < last_contrast_pos, _CONCESSION).otherwise(1.0)
            )

        return F.transform(words, compute_word_factor)

    def compute_sentence_factors(words: Column) -> Column:
        contrast_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*CONTRASTS), pos)
        )
        return let(
            F.array_max(contrast_positions), lambda last: compute_factors(words, last)
        )

    return let(sentence, compute_sentence_factors)


def _hash_bucket(word: Column | str) -> Column:
    return F.pmod(F.hash(word), _NUM_HASH_BUCKETS)


def _with_feature_vectors(df: DataFrame) -> DataFrame:
    """Convert each row's word ``buckets`` and ``factors`` to a sparse ``features`` vector."""
    size = _NUM_HASH_BUCKETS

    def build_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx = pc.list_parent_indices(batch["buckets"]).to_numpy()
            flat_idx, inverse = np.unique(
                row_idx * size + batch["buckets"].flatten(), return_inverse=True
            )
            offsets = np.searchsorted(
                flat_idx, np.arange(len(batch) + 1) * size
            ).astype(np.int32)
            sums = np.bincount(inverse, batch["factors"].flatten())
            fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), size, np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, (flat_idx % size).astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, sums),
            }
            vectors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return df.mapInArrow(
        build_vectors, StructType().add("label", "double").add("features", VectorUDT())
    )


def train_sentence_model(labelled_df: DataFrame, path: str) -> None:
    """Train on all rows of ``words`` and ``label`` (0 to 4) and save the model to a new directory.

    The model is a table of each ``term`` with a non-zero weight, stored as ``value``. If the labels
    have no variance, the model is empty and scores everything as neutral.
    """
    hashed_df = labelled_df.select(
        (F.col("label") - float(NEUTRAL)).alias("label"),
        F.transform("words", _hash_bucket).alias("buckets"),
        grammar_factors(F.col("words")).alias("factors"),
    )
    weights = np.zeros(_NUM_HASH_BUCKETS)
    with training_set(_with_feature_vectors(hashed_df)) as train_df:
        num_rows, label_variance = train_df.agg(
            F.count("*"), F.var_pop("label")
        ).first()
        if label_variance:
            regression = LinearRegression(
                solver="l-bfgs",
                maxIter=_ITERATIONS,
                regParam=_PENALTY / num_rows,
                elasticNetParam=0.9,
                fitIntercept=False,
                standardization=False,
            )
            weights = regression.fit(train_df).coefficients.toArray()
    nonzero_buckets = np.flatnonzero(weights)
    bucket_weights = pa.table(
        {"bucket": nonzero_buckets, "value": weights[nonzero_buckets]}
    )
    terms_df = labelled_df.select(F.explode("words").alias("term")).withColumn(
        "bucket", _hash_bucket("term")
    )
    weighted_df = terms_df.join(
        F.broadcast(labelled_df.sparkSession.createDataFrame(bucket_weights)), "bucket"
    )
    weighted_df.select("term", "value").distinct().write.parquet(path)


class SentenceModel:
    """A self-contained model saved at ``path`` by :func:`train_sentence_model`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.weights = TermDictionary(
            spark.read.schema("term string, value double").parquet(path)
        )

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``sentence_scores`` and their maximum as ``sentiment``, defaulting to neutral."""
        scores = F.col("sentences")["sentiment"]
        max_score = F.coalesce(F.array_max(scores), F.lit(NEUTRAL))
        scored_df = weigh_sentences(df, self.weights, text_col, grammar_factors)
        return scored_df.withColumns(
            {"sentence_scores": scores, "sentiment": max_score}
        ).drop("sentences")
