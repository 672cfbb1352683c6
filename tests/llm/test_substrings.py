"""Test substring deduplication and path compaction against brute-force references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quillmesh.llm import substrings
from quillmesh.llm.hashed_corpus import HashedCorpus
from quillmesh.llm.substrings import remove_repeated_passages, find_repeated_paths
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, split_words


def generate_random_rows(seed, alphabet):
    rng = random.Random(seed)
    ids = rng.sample(range(1000), 40)
    return [(i, " ".join(rng.choices(alphabet, k=rng.randint(0, 40)))) for i in ids]


def deduplicate_brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            tuple(sorted(removed)),
            deduplicated_text,
        )
    return Counter(results[row] for row in rows)


def deduplicate_with_spark(spark, rows, window, **memory_options):
    results = remove_repeated_passages(
        corpus(spark, rows), window, **memory_options
    ).collect()
    return Counter(
        (*row[:3], tuple(i for span in row.removed for i in range(*span)), row.text)
        for row in results
    )


def test_deduplicates_repeated_text_and_handles_edge_cases(shuffling_spark):
    original = generate_text(1, 900)
    passage = generate_text(2, 55)
    rows = [
        *EDGE_CASE_ROWS,
        (50, original),
        (7, original.replace(" ", "\n ")),
        (60, "again " * 100),
    ]
    rows += [
        (100 + i, f"{generate_text(100 + i, i)} {passage} {generate_text(200 + i, 9)}")
        for i in range(30)
    ]
    rows += [(300 + i, original.replace(" ka ", f" edit{i} ", i)) for i in range(8)]
    rows += [
        (400, " ".join(split_words(passage)[:19])),
        (401, " ".join(split_words(passage)[:20])),
    ]
    rows += [(None, passage)]
    assert deduplicate_with_spark(
        shuffling_spark, rows, 20, chunk_bytes=9000
    ) == deduplicate_brute_force(rows, 20)


@pytest.mark.parametrize(("window", "alphabet"), [(1, "abcdefgh"), (7, "ab")])
def test_highly_branching_graph_matches_brute_force(spark, window, alphabet):
    rows = generate_random_rows(window, alphabet)
    assert deduplicate_with_spark(
        spark, rows, window, chunk_bytes=200
    ) == deduplicate_brute_force(rows, window)


def test_edge_hash_collisions_do_not_remove_text(spark, monkeypatch):
    narrow_hash_dtype = np.dtype([("hash", "u1"), *substrings._EDGE.descr[1:]])
    monkeypatch.setattr(substrings, "_EDGE", narrow_hash_dtype)
    rows = [(i, generate_text(i, 100)) for i in range(20)]
    assert deduplicate_with_spark(spark, rows, 20) == deduplicate_brute_force(rows, 20)


def test_repeated_paths_are_maximal_and_nonbranching(spark):
    rows = generate_random_rows(3, "ab")[:8]
    window = 6
    walks = {}
    predecessors = defaultdict(list)
    successors = defaultdict(list)
    for doc_id, text in rows:
        words = split_words(text)
        walk = walks[doc_id] = list(zip(*(words[offset:] for offset in range(window))))
        for prev_edge, edge, next_edge in zip([None, *walk], walk, [*walk[1:], None]):
            predecessors[edge].append(prev_edge)
            successors[edge].append(next_edge)
    expected = defaultdict(list)
    for doc_id, walk in walks.items():
        for i, edge in enumerate(walk):
            if len(predecessors[edge]) < 2:
                continue
            if (
                i
                and set(predecessors[edge]) == {walk[i - 1]}
                and set(successors[walk[i - 1]]) == {edge}
            ):
                expected[doc_id][-1][1] += 1
            else:
                expected[doc_id].append([i, i + 1])
    actual = find_repeated_paths(HashedCorpus(corpus(spark, rows)), window).collect()
    assert {row.key.doc_id: sorted(map(list, row.paths)) for row in actual} == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")]], ids=["empty", "no windows"]
)
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert deduplicate_with_spark(spark, rows, 20) == deduplicate_brute_force(rows, 20)
