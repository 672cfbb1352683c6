"""Two-stage language identification: predict the family, then the language within it.

Separating Germanic from Romance is easy, while Spanish versus Portuguese needs different features.
One-vs-one linear support vector machines (SVMs) therefore vote on the family, and SVMs trained only
on that family's languages vote on the language. Features are hashed byte n-grams of whole texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.llm.batches import to_list_array, sliced_udf, to_struct_array
from quillmesh.llm.documents import balanced_sample

UNDETERMINED = "und"

# ISO 639-1 codes by family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "dravidian": "kn ml ta te".split(),
    "finnic": "et fi".split(),
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "indo-aryan": "bn gu hi mr ne pa ur".split(),
    "iranian": "fa ku ps tg".split(),
    "malayic": "id ms".split(),
    "romance": "ca es fr gl it oc pt ro".split(),
    "semitic": "am ar he mt".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "turkic": "az kk ky tr tt uz".split(),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_LIMITS = {"max_size": 1 << 18, "max_rows": 64}
_MAX_EPOCHS, _TOLERANCE, _COST = 100, 0.02, 1.0

# Sigmoid slope: a text on an SVM's margin boundary gets a confidence of 0.98.
_STEEPNESS = 4.0


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    sizes = pc.binary_length(lowered).to_numpy()
    text_bytes = np.frombuffer(
        b"".join(lowered.cast(pa.binary()).to_pylist()), np.uint8
    )
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, sizes
    )
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    counts = np.zeros(len(texts) * _NUM_FEATURES)
    hashes = np.zeros(len(text_bytes), np.uint32)
    for _ in range(_MAX_NGRAM_LENGTH):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[starts] = 0
        hashes = (prefix_hashes + text_bytes) * _HASH_MULTIPLIER
        counts += np.bincount(
            row_offsets | hashes >> (32 - _FEATURE_BITS), minlength=len(counts)
        )
    totals = np.maximum(1, _MAX_NGRAM_LENGTH * sizes.astype(np.int64))
    return np.sqrt(counts.reshape(-1, _NUM_FEATURES) / totals[:, None])


def _extract_sparse_features(texts: pa.Array) -> pa.StructArray:
    dense = _extract_features(texts)
    rows, columns = np.nonzero(dense)
    lengths = np.bincount(rows, minlength=len(texts))
    return to_struct_array(
        indices=to_list_array(columns.astype(np.int16), lengths),
        values=to_list_array(dense[rows, columns].astype(np.float32), lengths),
    )


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a squared-hinge linear SVM by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced. There is no intercept, so a text unlike either class scores near 0.
    """
    examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
    signs = examples["sign"].to_numpy()
    indices, values = (
        [v.values.to_numpy() for v in examples[c]] for c in ("indices", "values")
    )
    class_sizes = np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    diagonal = class_sizes / (_COST * len(signs))
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(signs)):
            gradient = (
                signs[i] * (weights[indices[i]] @ values[i])
                - 1
                + diagonal[i] * duals[i]
            )
            step = max(-duals[i], -gradient / (1 + diagonal[i]))
            if step:
                duals[i] += step
                weights[indices[i]] += step * signs[i] * values[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table({"machine": examples["machine"][:1], "weights": [weights]})


def _predict_one_vs_one(
    features: np.ndarray, weights: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and a confidence based on its smallest pairwise margin.

    Vote ties are broken by the higher confidence, then by the lowest class index.
    """
    margins = np.full((len(features), n_classes, n_classes), np.inf)
    class_a, class_b = np.triu_indices(n_classes, 1)
    margins[:, class_a, class_b] = np.einsum("tf,mf->tm", features, weights)
    margins[:, class_b, class_a] = -margins[:, class_a, class_b]
    confidence = 1 / (1 + np.exp(-_STEEPNESS * margins.min(axis=2)))
    predicted = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
    return predicted, confidence[np.arange(len(features)), predicted]


def _null_if_no_letters(text_col: str) -> Column:
    return F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with SVM weights ``between`` families and ``within`` each."""

    families: list[list[str]]
    between: np.ndarray
    within: list[np.ndarray]

    def predict(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the product of both stages' confidences.

        The result is ``und`` and 0 for null text, text with no letters, or an empty model.
        """
        udf = sliced_udf(
            spark, self._predict, "lang_pred string, score double", **_SLICE_LIMITS
        )
        return udf(_null_if_no_letters(text_col))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            family_ids, family_scores = _predict_one_vs_one(
                features, self.between, len(self.families)
            )
            for family_id, (languages, weights) in enumerate(
                zip(self.families, self.within)
            ):
                in_family = is_valid & (family_ids == family_id)
                lang_ids, lang_scores = _predict_one_vs_one(
                    features[in_family], weights, len(languages)
                )
                labels[in_family] = np.array(languages, object)[lang_ids]
                scores[in_family] = family_scores[in_family] * lang_scores
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def train_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 6000,
    max_classifiers: int = 2000,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    The SVMs are fitted in parallel on a :func:`balanced_sample` of at most ``max_examples`` whole
    texts. The model is shipped to every task, so label sets needing more than ``max_classifiers``
    SVMs (64 KB each) raise ``ValueError``; group the labels into ``families`` to reduce the count.
    """
    spark = labelled.sparkSession
    sample = balanced_sample(labelled.select("text", "lang"), "lang", max_examples)
    sample = sample.filter(_null_if_no_letters("text").isNotNull())
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    codes_by_family = defaultdict(list)
    for code in sorted(row.lang for row in sample.select("lang").distinct().collect()):
        codes_by_family[code in family_by_code, family_by_code.get(code, code)].append(
            code
        )
    language_groups = list(codes_by_family.values())

    class_sets = [
        language_groups,
        *([[code] for code in family] for family in language_groups),
    ]
    pairs_by_set = [list(combinations(classes, 2)) for classes in class_sets]
    class_pairs = [pair for pairs in pairs_by_set for pair in pairs]
    if len(class_pairs) > max_classifiers:
        raise ValueError(
            f"these languages need {len(class_pairs)} machines; the limit is {max_classifiers}"
        )
    assignments = [
        {"lang": code, "machine": classifier_id, "sign": sign}
        for classifier_id, pair in enumerate(class_pairs)
        for sign, codes in zip((1, -1), pair)
        for code in codes
    ]
    weights = np.zeros((len(class_pairs), _NUM_FEATURES))
    if assignments:
        vector_schema = "indices array<smallint>, values array<float>"
        features = sliced_udf(
            spark, _extract_sparse_features, vector_schema, **_SLICE_LIMITS
        )("text")
        fitted = (
            sample.select(
                "lang", F.xxhash64("text").alias("draw"), features.alias("features")
            )
            .join(
                F.broadcast(spark.createDataFrame(pa.Table.from_pylist(assignments))),
                "lang",
            )
            .select("machine", "sign", "draw", "features.*")
            .groupBy("machine")
            .applyInArrow(_fit_svm, "machine bigint, weights array<double>")
        )
        for classifier_id, fitted_weights in fitted.collect():
            weights[classifier_id] = fitted_weights
    between, *within = np.split(
        weights, np.cumsum([len(pairs) for pairs in pairs_by_set])[:-1]
    )
    return LanguageModel(language_groups, between, within)


def filter_identified_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, whose language is identified with a score of at least ``min_score``."""
    prediction = model.predict(docs.sparkSession)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
