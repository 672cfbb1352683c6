"""Test quality metrics, quantile sketch accuracy and adaptive thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from quillmesh.llm import sketches
from quillmesh.llm.quality import evaluate_quality
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, split_words
from tests.support import table, collect_sorted_rows


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        base_failed,
    )


def test_counts_match_python_reference(shuffling_spark):
    half_repeated = " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a a"),
        (2, "a b c\n \n \na b c\n#<a b"),
        (3, "a b"),
        (4, "c a b c"),
    ]
    rows += [(5, half_repeated), (6, "x " + half_repeated)]
    results = evaluate_quality(corpus(shuffling_spark, rows)).collect()
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    actual = Counter(tuple(row[name] for name in columns) for row in results)
    assert actual == Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert not any(row.kept for row in results if row.base_failed)


def test_thresholds_are_per_source_with_language_fallback(spark):
    def generate_markup_text(seed):
        return generate_text(seed, 80).replace(" ", "* ", 40)

    rows = [(i, generate_text(i, 80), "en", "news") for i in range(60)]
    rows += [(100 + i, generate_markup_text(i), "de", None) for i in range(60)]
    rows += [(200 + i, generate_markup_text(i), "de", "wiki") for i in range(200)]
    rows += [(500 + i, generate_text(i, 80), "de", "news") for i in range(60)]
    cases = {
        900: ("de", "news"),
        901: ("en", "rare"),
        902: ("de", "rare"),
        903: (None, None),
    }
    rows += [
        (doc_id, generate_markup_text(1), *group) for doc_id, group in cases.items()
    ]
    dropped_df = (
        evaluate_quality(corpus(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    assert collect_sorted_rows(dropped_df) == [(900, ["symbols"]), (901, ["symbols"])]


def test_merged_sketches_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4000), np.zeros(500))
    rows = [(i % 7, "all", value) for i, value in enumerate([*values.tolist(), None])]
    rows = table(spark, rows, "part int, of string, v double")
    partial_sketches = sketches.build_quantile_sketches(rows, ["of", "part"], "v")
    quantiles = {"low": 0.05, "median": 0.5, "high": 0.99}
    estimates = sketches.estimate_quantiles(
        sketches.merge(partial_sketches, ["of"]), ["of"], quantiles
    ).first()
    assert estimates.n == len(values)
    for name, quantile in quantiles.items():
        exact = np.quantile(values, quantile, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


def test_handles_empty_input(spark):
    assert evaluate_quality(corpus(spark, [])).collect() == []
