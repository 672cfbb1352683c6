"""Test the topic model against a dense NumPy reference and term sketches against exact counts."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillmesh.operators import topics
from quillmesh.operators.topics import DOCUMENT_PRIOR, TERM_PRIOR, fit_topics
from quillmesh.operators.vocabulary import estimate_frequent_terms
from quillmesh.plans import books
from quillmesh.plans.books_sql import (
    BOOK_COUNT_VECTORS,
    BOOK_TERM_COUNTS,
    BOOK_VOCABULARY,
)
from tests.support import get_data_dir, connect_duckdb, started, table

QUERIES = (
    books.book_topic_model,
    books.book_topic_mixtures,
    books.book_frequent_terms_estimate,
)


def make_term_counts_df(spark, counts):
    rows = [
        (int(d), int(w), int(counts[d, w]))
        for d, w in zip(*counts.nonzero(), strict=True)
    ]
    return table(spark, rows, "doc_id long, term_id long, n long")


def to_dense_matrix(df, row_key, column_key, value_col):
    entries = df.select(row_key, column_key, value_col).collect()
    dense = np.zeros(
        (max(entry[0] for entry in entries) + 1, max(entry[1] for entry in entries) + 1)
    )
    for i, j, value in entries:
        dense[i, j] = value
    return dense


def test_iterations_match_dense_expectation_maximisation(shuffling_spark):
    counts = np.random.default_rng(5).poisson(2.0, size=(12, 15))
    counts_df = make_term_counts_df(shuffling_spark, counts)
    initial = fit_topics(counts_df, k=3, iterations=0)
    fitted = fit_topics(counts_df, k=3, iterations=6)

    doc_topic = (
        to_dense_matrix(initial.document_shares, "doc_id", "topic", "share")
        * counts.sum(1)[:, None]
    )
    term_topic = to_dense_matrix(
        initial.term_weights, "term_id", "topic", "weight"
    ) * doc_topic.sum(0)
    for _ in range(6):
        term_weights = (term_topic + TERM_PRIOR) / (term_topic + TERM_PRIOR).sum(0)
        topic_scores = (doc_topic + DOCUMENT_PRIOR / 3)[:, None] * term_weights[None]
        expected_counts = (
            counts[..., None] * topic_scores / topic_scores.sum(2, keepdims=True)
        )
        term_topic = expected_counts.sum(0)
        doc_topic = expected_counts.sum(1)

    actual = to_dense_matrix(fitted.term_weights, "term_id", "topic", "weight")
    assert actual == pytest.approx(term_topic / term_topic.sum(0))
    actual = to_dense_matrix(fitted.document_shares, "doc_id", "topic", "share")
    assert actual == pytest.approx(doc_topic / counts.sum(1)[:, None])


def test_model_is_independent_of_block_size(spark, monkeypatch):
    counts = np.random.default_rng(5).poisson(2.0, size=(12, 15))
    baseline = fit_topics(make_term_counts_df(spark, counts), k=3, iterations=2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    monkeypatch.setattr(topics, "_BATCHES_PER_BLOCK", 1)
    counts_df = make_term_counts_df(session, counts)
    assert max(len(block.n) for block in topics._to_blocks(counts_df).collect()) == 20
    expected, actual = (
        to_dense_matrix(model.term_weights, "term_id", "topic", "weight")
        for model in (baseline, fit_topics(counts_df, k=3, iterations=2))
    )
    assert expected == pytest.approx(actual, rel=1e-12)


def test_recovers_synthetic_topics(spark):
    counts = np.random.default_rng(6).poisson(
        np.kron(np.eye(2), np.full((15, 10), 20.0))
    )
    top_terms_by_topic = defaultdict(set)
    for row in (
        fit_topics(make_term_counts_df(spark, counts), k=2).top_terms(10).collect()
    ):
        top_terms_by_topic[row.topic].add(row.term_id)
    assert sorted(top_terms_by_topic.values(), key=min) == [
        set(range(10)),
        set(range(10, 20)),
    ]


def check_frequent_terms(estimates, exact_counts):
    total = sum(exact_counts.values())
    reported_terms = {row["term"] for row in estimates}
    assert {
        term for term, n in exact_counts.items() if n >= 0.001 * total
    } <= reported_terms
    for row in estimates:
        assert exact_counts[row["term"]] >= 0.0005 * total
        assert row["n_estimate"] == pytest.approx(
            exact_counts[row["term"]], abs=0.0005 * total
        )
        assert row["n_total"] == total
        assert row["distinct_terms"] == pytest.approx(len(exact_counts), rel=0.05)


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    term_lists = (
        np.random.default_rng(7).zipf(1.05, size=(300, 1_000)).astype(str).tolist()
    )
    documents_df = table(
        spark, [(terms,) for terms in term_lists], "terms array<string>"
    ).coalesce(3)
    estimates = estimate_frequent_terms(documents_df, F.col("terms")).collect()
    check_frequent_terms(
        estimates, Counter(term for terms in term_lists for term in terms)
    )


@pytest.fixture(scope="module")
def results(spark):
    with started(QUERIES, spark, get_data_dir("sf0.01")) as futures:
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def database():
    return connect_duckdb(get_data_dir("sf0.01"))


def test_book_frequent_terms_estimate(results, database):
    exact_counts = {
        term: n for term, n, _ in database.execute(BOOK_TERM_COUNTS).fetchall()
    }
    check_frequent_terms(
        results(books.book_frequent_terms_estimate).to_pylist(), exact_counts
    )


def test_book_topics_are_distinct_and_reconstruct_corpus_distribution(
    results, database
):
    term_counts = {
        term: n for term, _, n in database.execute(BOOK_VOCABULARY).fetchall()
    }
    model = results(books.book_topic_model).to_pandas()
    assert dict(zip(model.term, model.n, strict=True)) == term_counts
    weights = model.pivot(index="term", columns="topic", values="weight")
    assert weights.sum().tolist() == pytest.approx([1.0] * 5)
    assert (weights > 0).all().all()
    assert (weights.corr() - np.eye(5)).max().max() < 0.9
    term_distribution = weights.index.map(term_counts) / sum(term_counts.values())
    mixture = np.linalg.lstsq(weights, term_distribution)[0]
    assert (mixture > 0).all() and np.abs(
        weights @ mixture - term_distribution
    ).sum() < 1e-6


def test_books_with_same_dominant_topic_have_higher_cosine_similarity(
    results, database
):
    counts = database.execute(BOOK_COUNT_VECTORS).df().query("term_id >= 0")
    counts = counts.pivot(index="file_path", columns="term_id", values="n").fillna(0)
    mixtures = results(books.book_topic_mixtures).to_pandas()
    assert (
        mixtures.groupby("file_path").n_terms.first().to_dict()
        == counts.sum(axis=1).to_dict()
    )
    shares = mixtures.pivot(
        index="file_path", columns="topic", values="share"
    ).to_numpy()
    assert shares.sum(1) == pytest.approx(1.0)
    vectors = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    same_topic = shares.argmax(1)[:, None] == shares.argmax(1)
    assert (
        similarities[np.triu(same_topic, 1)].mean()
        > 2 * similarities[~same_topic].mean()
    )


def test_empty_input_returns_no_rows(spark, empty_tables):
    with started(QUERIES, spark, empty_tables) as futures:
        assert [future.result().num_rows for future in futures.values()] == [0, 0, 0]
