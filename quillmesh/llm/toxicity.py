"""Toxicity scoring with weak supervision.

1. Labeling functions (lexicons and regex patterns) vote on every document. Some are handwritten.
   The rest are learned from any available labels, to cover languages and slurs the lists miss.
2. A :class:`LabelModel` estimates their accuracies and correlations from the votes alone.
3. A logistic regression on words and stems is fitted to its posterior labels and used for scoring.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.llm.batches import EncodedWords, to_list_array, sliced_udf, iter_slices
from quillmesh.llm.documents import balanced_sample
from quillmesh.llm.label_model import LabelModel, fit_label_model
from quillmesh.scratch import materialize, materialize_with_metrics
from quillmesh.session import distribute_package

# Abusive English words, by category.
LEXICONS = {
    "stupidity": "cretin dimwit dumb halfwit idiot idiots imbecile moron morons stupid".split(),
    "contempt": "despicable disgusting loser losers pathetic repulsive vile worthless".split(),
    "dehumanising": "filth garbage parasite parasites scum subhuman trash vermin".split(),
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucking shit".split(),
}

# Abusive phrases, as RE2 patterns.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a complete|a total)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|drop dead)\b",
    "threat": r"(?i)\b(?:kill yourself|i(?: will|'ll) (?:kill|hurt|find) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
}

_STEM_WILDCARD = "*"
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_NUM_WORD_LEXICONS = 3
_MAX_LEXICON_TERMS = 2000
_MAX_CLASSIFIER_TERMS = 512
_DENSE_ROWS = 2000

# Minimum toxic to non-toxic frequency ratio and minimum G statistic for a term to be selected.
_MIN_RATE_RATIO, _MIN_SIGNIFICANCE = 8.0, 20.0

# A lexicon needs one hit per this many words to vote toxic, so length alone never flags a text.
# Non-toxic words share stems with abusive ones, so a stem match counts as a partial hit.
_WORDS_PER_HIT = 500
_STEM_HIT_WEIGHT = 0.5

# Features are term frequencies in percent. Adding this to the word count smooths very short texts.
_LENGTH_OFFSET = 100
_MAX_FEATURE_VALUE = 3.0


class _Terms:
    """Lowercased tokens of a batch of texts, matched by whole word or by stem, like ``idio*``."""

    def __init__(self, texts: pa.Array) -> None:
        raw_words = EncodedWords.of(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM\pN]+", " "
        )
        tokens = EncodedWords.of(normalized)
        codes = (
            to_list_array(tokens.codes, tokens.lengths)
            .take(raw_words.codes)
            .flatten()
            .to_numpy()
        )
        lengths = raw_words.total(tokens.lengths[raw_words.codes]).astype(np.int64)
        self.words = EncodedWords(tokens.vocabulary, codes, lengths)
        self._forms = {0: tokens.vocabulary}

    def form(self, length: int) -> pa.Array:
        """Return the vocabulary's stems of the given length, with null for shorter words.

        A length of 0 returns the whole words.
        """
        if length not in self._forms:
            stems = pc.utf8_replace_slice(
                self.words.vocabulary, length, 1 << 30, _STEM_WILDCARD
            )
            is_long_enough = pc.greater(pc.utf8_length(stems), length)
            self._forms[length] = pc.if_else(is_long_enough, stems, None)
        return self._forms[length]

    def hits(self, lexicon: Sequence[str]) -> np.ndarray:
        """Count lexicon matches in each text, weighting stem matches less than whole words."""
        weights = np.zeros(len(self.words.vocabulary))
        for length in sorted({_stem_length(term) for term in lexicon}, reverse=True):
            is_match = pc.is_in(self.form(length), pa.array(lexicon)).to_numpy(
                zero_copy_only=False
            )
            weights[is_match] = _STEM_HIT_WEIGHT if length else 1
        return self.words.total(weights[self.words.codes])

    def features(self, terms: Sequence[str]) -> np.ndarray:
        """Return the classifier's term frequency features per text. ``terms`` must be distinct."""
        words = self.words
        counts = np.zeros((len(self.words.lengths), len(terms)))
        for length in {_stem_length(term) for term in terms}:
            term_idx = (
                pc.index_in(self.form(length), pa.array(terms)).fill_null(-1).to_numpy()
            )
            positions = np.flatnonzero((term_idx >= 0)[words.codes])
            np.add.at(
                counts, (words.owners[positions], term_idx[words.codes[positions]]), 1
            )
        percentages = 100 * counts / (words.lengths[:, None] + _LENGTH_OFFSET)
        return np.minimum(percentages, _MAX_FEATURE_VALUE)


def _stem_length(term: str) -> int:
    return len(term) - 1 if term.endswith(_STEM_WILDCARD) else 0


def _term_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's count (``uses``) and label-weighted count (``toxic``) per batch slice.

    A word is counted once per text. The row with a null term holds the totals over all words.
    """
    for batch in batches:
        for rows in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            terms = _Terms(rows["text"])
            pairs = np.sort(
                terms.words.codes.astype(np.int64) * len(rows) + terms.words.owners
            )
            word_idx, text_idx = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], len(rows)
            )
            doc_counts = np.bincount(word_idx)
            toxic_counts = (
                np.bincount(word_idx, rows["label"].to_numpy()[text_idx]) * 1.0
            )
            null_terms = pa.nulls(len(doc_counts), pa.string())
            for form in (null_terms, *map(terms.form, (0, *_STEM_LENGTHS))):
                word_counts = pa.table(
                    {"term": form, "uses": doc_counts, "toxic": toxic_counts}
                )
                word_counts = (
                    word_counts if form is null_terms else word_counts.drop_null()
                )
                groups = word_counts.group_by("term", use_threads=False)
                totals = groups.aggregate([("uses", "sum"), ("toxic", "sum")])
                yield from totals.rename_columns(word_counts.column_names).to_batches()


def select_toxic_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` words and stems that predict toxic ``text``, most significant first.

    ``label`` is the probability that an example is toxic.
    """
    distribute_package(examples.sparkSession)
    toxic_count = F.col("toxic")
    nontoxic_count = F.col("uses") - F.col("toxic")
    term_counts, totals = materialize_with_metrics(
        examples.mapInArrow(_term_totals, "term string, uses bigint, toxic double")
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.round(F.sum("toxic"), 6).alias("toxic"))
        .filter(toxic_count > 1),
        bad=F.max(toxic_count),
        good=F.max(nontoxic_count),
    )
    if not totals["good"]:
        return []
    base_rate = totals["bad"] / (totals["bad"] + totals["good"])

    def compute_g_component(observed: Column, expected_rate: float) -> Column:
        return F.coalesce(
            2 * observed * F.log(observed / (expected_rate * F.col("uses"))), F.lit(0.0)
        )

    g_statistic = compute_g_component(toxic_count, base_rate) + compute_g_component(
        nontoxic_count, 1 - base_rate
    )
    candidates = term_counts.filter(
        toxic_count / totals["bad"] >= _MIN_RATE_RATIO * nontoxic_count / totals["good"]
    )
    ranked = candidates.filter(g_statistic >= _MIN_SIGNIFICANCE).orderBy(
        g_statistic.desc(), "term"
    )
    return [row.term for row in ranked.limit(limit).collect()]


def learn_lexicons(examples: DataFrame) -> dict[str, list[str]]:
    """Split the terms from :func:`select_toxic_terms` into lexicons.

    Stems get one lexicon per length, and whole words are spread across several lexicons by rank.
    """
    lexicons = defaultdict(list)
    for rank, term in enumerate(select_toxic_terms(examples, _MAX_LEXICON_TERMS)):
        length = _stem_length(term)
        group = f"stems_of_{length}" if length else f"words_{rank % _NUM_WORD_LEXICONS}"
        lexicons[f"learned_{group}"].append(term)
    return dict(lexicons)


@dataclass(frozen=True)
class LabelingFunctions:
    """Named ``lexicons`` of lowercase words and stems, and named regex ``patterns``."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in bitmask order."""
        return [*self.lexicons, *self.patterns]

    def votes(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return a bitmask of the labeling functions that flag each text as toxic."""
        return sliced_udf(spark, self._votes, "bigint")(text_col)

    def _votes(self, texts: pa.Array) -> pa.Array:
        terms = _Terms(texts)
        min_hits = np.maximum(1, terms.words.lengths / _WORDS_PER_HIT)
        votes = [terms.hits(lexicon) >= min_hits for lexicon in self.lexicons.values()]
        for pattern in self.patterns.values():
            matches = pc.match_substring_regex(texts, pattern).fill_null(False)
            votes.append(matches.to_numpy(zero_copy_only=False))
        return pa.array((1 << np.arange(len(votes))) @ np.array(votes, np.int64))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over ``terms``, with its training labeling functions and label model."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that each text is toxic.

        Null or empty text gets the same score as text with no matching terms.
        """
        return sliced_udf(spark, self._score, "double", max_rows=_DENSE_ROWS)(text_col)

    def _score(self, texts: pa.Array) -> pa.Array:
        log_odds = (_Terms(texts).features(self.terms) * self.weights).sum(
            axis=1
        ) + self.intercept
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)


def _sample_labelled_texts(
    docs: DataFrame, sampled_labels: DataFrame, join_keys: list[str], max_rows: int
) -> DataFrame:
    """Return up to ``max_rows`` sampled ``text`` and ``label`` rows, partitioned over all cores."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    labelled = (
        texts.join(F.broadcast(sampled_labels), join_keys)
        .select("text_hash", "text", "label")
        .distinct()
    )
    sample = (
        labelled.orderBy("text_hash", "label").limit(max_rows).select("text", "label")
    )
    return materialize(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )


def _fit_classifier(
    examples: DataFrame, terms: list[str], regularisation: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative coefficients to soft labels.

    Each example is expanded into two weighted rows, one per class.
    """

    def vectorize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _Terms(texts).features(terms).ravel(), np.full(len(texts), len(terms))
        )

    features_udf = sliced_udf(
        examples.sparkSession, vectorize, "array<double>", max_rows=_DENSE_ROWS
    )
    features_df = materialize(
        examples.select(features_udf("text").cast("array<float>").alias("x"), "label")
    )
    weighted_df = features_df.selectExpr(
        "x", "stack(2, 1d, label, 0d, 1 - label) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=regularisation,
        standardization=False,
        maxIter=30,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(terms), [0.0] * len(terms)),
    )
    model = estimator.fit(weighted_df.withColumn("features", array_to_vector("x")))
    return model.coefficients.toArray(), model.intercept


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = 8000,
    regularisation: float = 1e-3,
) -> ToxicityModel:
    """Train a model on document ``text`` and optional ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The label model is fitted to the votes on all documents. The learned lexicons and the classifier
    are each fitted to a balanced, deduplicated sample of at most ``max_examples`` full texts. Null
    labels and labels for unknown documents are ignored. If no predictive terms are found, as with
    an empty corpus, every text gets the label model's prior as its score.
    """
    spark = docs.sparkSession
    labeling_functions = LabelingFunctions(lexicons, patterns)
    nontoxic_votes = None
    if labels is not None:
        gold_labels = labels.select(
            "doc_id", (F.col("toxic") != 0).cast("double").alias("label")
        )
        sampled_labels = balanced_sample(gold_labels, "label", max_examples)
        labelled = _sample_labelled_texts(
            docs, sampled_labels, ["doc_id"], max_examples
        )
        labeling_functions = LabelingFunctions(
            {**lexicons, **learn_lexicons(labelled)}, patterns
        )
        nontoxic_votes = labelled.filter("label = 0").select(
            labeling_functions.votes(spark).alias("votes")
        )

    text_hash = F.xxhash64("text").alias("text_hash")
    votes_df = materialize(
        docs.select(text_hash, labeling_functions.votes(spark).alias("votes"))
    )
    label_model = fit_label_model(
        votes_df, len(labeling_functions.names), nontoxic_votes
    )

    posterior = label_model.posterior(F.col("votes"))
    weak_labels = votes_df.select(
        "text_hash", "votes", (posterior >= 0.5).alias("likely")
    )
    sampled_labels = balanced_sample(weak_labels, "likely", max_examples).withColumn(
        "label", posterior
    )
    examples = _sample_labelled_texts(docs, sampled_labels, ["text_hash"], max_examples)
    terms = select_toxic_terms(examples, _MAX_CLASSIFIER_TERMS)
    if not terms:
        prior_odds = label_model.prior / (1 - label_model.prior)
        return ToxicityModel(
            labeling_functions, label_model, [], np.zeros(0), float(np.log(prior_odds))
        )
    weights, intercept = _fit_classifier(examples, terms, regularisation)
    return ToxicityModel(labeling_functions, label_model, terms, weights, intercept)
