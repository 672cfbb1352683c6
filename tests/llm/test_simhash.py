"""Test SimHash against a Python reference and the index against an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quillmesh.llm.gray_index import GrayIndex, gray_rank
from quillmesh.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, split_words
from tests.support import table, collect_sorted_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def reference_near_duplicate_pairs(fingerprints, max_distance):
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    pair_indices = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(fingerprints[i], fingerprints[j]) for i, j in pair_indices]


@pytest.mark.parametrize(
    ("distance", "page_size"), [(4, 8), (4, 4096), (0, 300), (7, 300)]
)
def test_index_components_match_brute_force(shuffling_spark, distance, page_size):
    rng, fingerprints = random.Random(distance), {0, (1 << 64) - 1, 1 << 63}

    def flip_random_bits(bits, n):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n))

    for _ in range(700):
        bits = rng.getrandbits(64)
        fingerprints |= {bits, flip_random_bits(bits, distance + rng.choice([0, 0, 1]))}
    fingerprints |= {flip_random_bits(bits, rng.randint(1, 5)) for _ in range(300)}
    fingerprints = sorted(map(signed, fingerprints))
    df = table(
        shuffling_spark, [(bits,) for bits in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_rows(GrayIndex(df, distance, page_size).links())
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, distance)
    )


def test_internal_nodes_prune_most_page_pairs(spark):
    index = GrayIndex(
        spark.range(20_000).select(F.xxhash64("id").alias("fingerprint")), 4, 64
    )
    assert index.page_pairs().count() < 5 * index.pages.count()


def test_gray_rank_sorts_in_gray_code_order(spark):
    codes = [signed((n ^ n >> 1) << 58) for n in range(64)]
    df = table(spark, [(code,) for code in sorted(codes)], "bits bigint")
    assert [row.bits for row in df.orderBy(gray_rank(F.col("bits"))).collect()] == codes


def test_grouping_and_deduplication_match_brute_force(shuffling_spark):
    original = generate_text(1, 1500)
    rows = [
        *EDGE_CASE_ROWS,
        (40, original),
        (30, original.upper()),
        (None, original),
        (3, "ONE"),
    ]
    rows += [(100 + i, original.replace(" ka ", f" edit{i} ", 1)) for i in range(20)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, 4)
    )

    def get_min_doc_id(bits):
        ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in groups[bits] and i is not None
        ]
        return min(ids, default=None)

    docs_df = corpus(shuffling_spark, rows)
    expected = [
        (doc_id, bits, get_min_doc_id(bits))
        for (doc_id, _), bits in zip(rows, fingerprints)
    ]
    assert Counter(collect_sorted_rows(near_duplicate_groups(docs_df))) == Counter(
        expected
    )
    assert sum(component == 30 for *_, component in expected) > 20

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {min(group) for group in groups.values()}
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        map(get_min_doc_id, representatives)
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []
