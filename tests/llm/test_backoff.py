"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from quillmesh.llm.backoff import count_ngrams, score_leave_one_out, score_corpus
from quillmesh.llm.hashed_corpus import HashedCorpus
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, split_words


def ngrams(text, order):
    words = tuple(split_words(text))
    sizes = range(1, order + 1)
    counts = Counter(words[i : i + n] for n in sizes for i in range(len(words) - n + 1))
    return counts + Counter({(): len(words)})


def reference_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(1, counts[()])
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = tuple(split_words(text))
    log10_score = sum(
        math.log10(score(words[max(0, i + 1 - order) : i + 1]))
        for i in range(len(words))
    )
    return len(words), sum(not counts[word,] for word in words), log10_score


def assert_scores(actual, expected):
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        *(sorted(rows, key=lambda r: str(r[:3])) for rows in (actual, expected))
    ):
        assert row[:3] == expected_row[:3] and row.log10_score == pytest.approx(
            expected_row[3]
        )
        perplexity = (
            10 ** (-expected_row[3] / expected_row[1]) if expected_row[1] else None
        )
        assert row.perplexity == pytest.approx(perplexity)


def test_leave_one_out_scores_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_text(i, 3 * i, "a b")) for i in range(12)),
        (20, "mine " * 50),
    ]
    corpus_counts = sum((ngrams(text, 3) for _, text in rows), Counter())
    expected = [
        (i, *reference_score(text, corpus_counts - ngrams(text, 3), 3))
        for i, text in rows
    ]
    assert_scores(
        score_leave_one_out(corpus(spark, rows), chunk_bytes=500).collect(), expected
    )


def test_small_model_scores_larger_corpus(spark):
    training_text = generate_text(0, 300, "a b")
    rows = [(i, generate_text(i, 60, "a b c")) for i in range(30)]
    model = count_ngrams(HashedCorpus(corpus(spark, [(0, training_text)])), order=2)
    actual = score_corpus(
        HashedCorpus(corpus(spark, rows), bucket_records=20), model
    ).collect()
    assert_scores(
        actual,
        [(i, *reference_score(text, ngrams(training_text, 2), 2)) for i, text in rows],
    )


def test_handles_empty_input(spark):
    assert score_leave_one_out(corpus(spark, [])).collect() == []
