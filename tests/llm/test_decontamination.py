"""Test the prefix-filtered decontamination join against brute-force sliding-window matching."""

import random
import re
from collections import Counter

import pytest

from quillmesh.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_passages,
)
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import table, collect_sorted_rows

QUESTION = "Which of these twelve made-up words is, in 2 ways, the Ünique one?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "a b a b a b a b a b a"),
    (2, "One"),
    (3, "red fox"),
    (4, "b b a a b"),
    (5, None),
    (6, " ?! "),
    (None, "an item that has no id"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id bigint, text string")


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text):
    words = reference_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = reference_words(item)
        for window in [item[i : i + 10] for i in range(max(1, len(item) - 9)) if item]:
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, item_ids - {None}))),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_hits_match_brute_force(shuffling_spark, broadcast_bytes):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 20)} {QUESTION}\n{QUESTION}"),
        (2, QUESTION.upper()),
    ]
    rows += [
        (3, QUESTION[:40]),
        (4, "RED_fox red foxes"),
        (5, "An item that has no id."),
    ]
    rows += [(None, QUESTION), (6, "red fox"), (6, "red fox"), (6, "fox red")]
    rows += [
        (100 + i, " ".join(rng.choices(["a", "b", "a b"], k=40))) for i in range(30)
    ]
    docs = corpus(shuffling_spark, rows)
    items = benchmark(shuffling_spark)
    actual = measure_contamination(
        docs, items, broadcast_bytes=broadcast_bytes
    ).collect()
    expected = Counter(
        (doc_id, *reference_contamination(text)) for doc_id, text in rows
    )
    assert (
        Counter(
            (*fields, tuple(positions), tuple(ids))
            for *fields, positions, ids in actual
        )
        == expected
    )


def test_lower_containment_threshold_tolerates_one_edit(spark):
    item = "q r s t u v w x y z"
    rows = [
        (1, "p " + item.replace("u", "edit")),
        (2, "q r edit t u v w edit y z"),
        (3, item[2:]),
    ]
    passages = find_passages(
        corpus(spark, rows), benchmark(spark, [(1, item)]), containment=0.6
    )
    assert collect_sorted_rows(passages.select("key.doc_id", "start", "length")) == [
        (1, 1, 10)
    ]


def test_only_contaminated_rows_are_dropped(spark):
    docs = corpus(
        spark, [(1, QUESTION), (1, "clean"), (None, "red fox"), (None, None), (2, "")]
    )
    clean_docs = drop_contaminated(docs, benchmark(spark))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs.select("doc_id", "text")) == [
        (1, "clean"),
        (2, ""),
        (None, None),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert measure_contamination(corpus(spark, []), benchmark(spark)).collect() == []
    actual = measure_contamination(
        corpus(spark, [(1, "red fox")]), benchmark(spark, [])
    )
    assert collect_sorted_rows(actual) == [(1, 2, [], [])]
