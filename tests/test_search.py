"""Test search and similarity against worked examples and brute-force results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from quillmesh.operators.search import SearchIndex, search
from quillmesh.plans.movies import similar_movies
from quillmesh.plans.movies_sql import PLOT_TFIDF_INDEX
from tests.support import (
    get_data_dir,
    connect_duckdb,
    get_executed_plan,
    table,
    collect_sorted_rows,
)

PLOTS = [(1, "funny action action"), (2, "funny drama"), (3, "space drama drama")]


def build_search_index(spark, documents):
    return SearchIndex.build(
        table(spark, documents, "doc_id long, text string"), ["the"]
    )


def test_saved_index_supports_term_and_cosine_queries(spark, tmp_path):
    build_search_index(spark, PLOTS).save(str(tmp_path / "index"))
    index = SearchIndex.load(spark, str(tmp_path / "index"), ["the"])
    queries_df = table(
        spark, [("the Action!",), ("funny action",), ("the",)], "query_text string"
    )
    results_df = search(index, queries_df)
    assert sorted(results_df.collect()) == [
        ("funny action", 1, "cosine", 1, pytest.approx(0.985402, abs=1e-6)),
        ("funny action", 2, "cosine", 2, pytest.approx(0.244830, abs=1e-6)),
        ("the Action!", 1, "term", 1, pytest.approx(2.197225, abs=1e-6)),
    ]
    assert "PushedFilters: [In(term" in get_executed_plan(results_df)


def test_search_prunes_index_partitions_by_query_term(spark, tmp_path):
    index = build_search_index(
        spark, [(n, f"common w{n} w{n // 2}") for n in range(60)]
    )
    partitioned_index = index.save(str(tmp_path / "index"), postings_per_shelf=20)
    queries_df = table(spark, [("w7",), ("w7 w30",)], "query_text string")
    results_df = search(partitioned_index, queries_df)
    assert (
        collect_sorted_rows(results_df)
        == collect_sorted_rows(search(index, queries_df))
        and partitioned_index.shelves == 9
    )
    assert "PartitionFilters: [shelf" in get_executed_plan(results_df)


def check_neighbours(actual, weights, k):
    """Assert that cosine scores are correct, ranked and sum to at least 90% of the exact top k."""
    doc_indices = {doc: i for i, doc in enumerate(sorted({doc for doc, _ in weights}))}
    term_indices = {term: i for i, term in enumerate({term for _, term in weights})}
    vectors = np.zeros((len(doc_indices), len(term_indices)))
    for (doc, term), weight in weights.items():
        vectors[doc_indices[doc], term_indices[term]] = weight
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, 0)

    neighbours_by_doc = defaultdict(list)
    for doc, rank, neighbour, score in sorted(actual):
        assert (
            0
            < score
            == pytest.approx(similarities[doc_indices[doc], doc_indices[neighbour]])
        )
        neighbours_by_doc[doc].append((-round(score, 9), neighbour))
        assert rank == len(neighbours_by_doc[doc]) <= k
    assert all(
        entries == sorted(set(entries)) for entries in neighbours_by_doc.values()
    )
    assert sum(row.score for row in actual) >= 0.9 * np.sort(similarities)[:, -k:].sum()


def reference_tfidf(documents):
    term_freqs = Counter(
        (doc, term) for doc, text in documents for term in (text or "").split()
    )
    doc_freqs = Counter(term for _, term in term_freqs)
    return {
        key: tf * math.log(len(documents) / doc_freqs[key[1]])
        for key, tf in term_freqs.items()
    }


def test_similar_movies_approximates_exact_nearest_neighbours(spark):
    data_dir = get_data_dir("sf0.01")
    postings = connect_duckdb(data_dir).execute(PLOT_TFIDF_INDEX).fetchall()
    weights = {(movie, term): tfidf for term, movie, _, _, tfidf, _ in postings}
    check_neighbours(similar_movies(spark, data_dir).collect(), weights, k=10)
