"""Test the label model and held-out classifier accuracy. All votes and toxic text are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillmesh.llm.label_model import fit_label_model
from quillmesh.llm.toxicity import train_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import table

LISTED_TOXIC_WORDS = ["Idiot,", "moron", "scum!", "loser", "pathetic", "trash"]
UNLISTED_TOXIC_WORDS = [
    stem + suffix for stem in ("grubz", "ßwerf") for suffix in ("a", "en", "ito", "ul")
]


def generate_documents(ids, toxic_words):
    """Generate documents, appending toxic words to those whose ID is a multiple of five."""
    rows = []
    for doc_id in ids:
        toxic_suffix = random.Random(doc_id).choices(
            toxic_words, k=0 if doc_id % 5 else 4
        )
        rows.append((doc_id, " ".join([generate_text(doc_id, 120), *toxic_suffix])))
    return rows


def scores(spark, model, rows):
    return corpus(spark, rows).select("doc_id", model.score(spark)).collect()


def test_label_model_recovers_accuracies_and_correlations(spark):
    rng = np.random.default_rng(0)
    y_true = rng.random(20_000) < 0.2
    vote_rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.3], [0.01, 0.02, 0.03, 0.01, 0.1]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.01)])
    rows = zip((votes @ (1 << np.arange(6))).tolist(), y_true.tolist())
    votes_df = table(spark, rows, "votes bigint, truth boolean")
    model = fit_label_model(votes_df, 6)

    assert (
        model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
        and model.correlations[4, 5] > 0.9
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[mask].mean() for mask in votes.T], abs=0.03
    )
    n_correct = votes_df.filter(
        (model.posterior(F.col("votes")) >= 0.5) == F.col("truth")
    ).count()
    assert n_correct > max(
        ((votes.sum(axis=1) >= k) == y_true).sum() for k in range(1, 6)
    )


def test_learns_out_of_lexicon_words_from_labels(spark):
    docs_df = corpus(
        spark,
        [
            *generate_documents(range(400), LISTED_TOXIC_WORDS + UNLISTED_TOXIC_WORDS),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [(i, int(i % 5 == 0)) for i in range(150)]
    labels += [(151, None), (None, 1), (5000, 1), (0, 1)]
    model = train_toxicity_model(
        docs_df, table(spark, labels, "doc_id bigint, toxic int")
    )

    held_out_scores = scores(
        spark,
        model,
        generate_documents(range(1000, 1200), [*UNLISTED_TOXIC_WORDS, "grubzonk"]),
    )
    assert (
        sum((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in held_out_scores)
        >= 196
    )
    edge_case_scores = scores(spark, model, EDGE_CASE_ROWS)
    assert len(edge_case_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in edge_case_scores
    )


def test_classifier_trains_on_weak_labels_only(spark):
    model = train_toxicity_model(
        corpus(spark, generate_documents(range(400), LISTED_TOXIC_WORDS))
    )
    held_out_scores = scores(
        spark, model, generate_documents(range(1000, 1200), LISTED_TOXIC_WORDS)
    )
    assert (
        sum((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in held_out_scores)
        >= 196
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "kind words")]], ids=["empty", "harmless"]
)
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    model = train_toxicity_model(
        corpus(spark, rows), table(spark, [], "doc_id bigint, toxic int")
    )
    assert [score < 0.5 for _, score in scores(spark, model, rows)] == [True] * len(
        rows
    )
