"""Test the shard directory against recursive splitting, and shard files against the input rows."""

import random
from collections import Counter, defaultdict

import pytest

from quillmesh.llm.sharding import hash_address, build_directory, look_up, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import table, collect_sorted_rows


def split(sizes, max_bytes, depth=0, prefix=0):
    if sum(sizes.values()) <= max_bytes or len(sizes) < 2:
        return [(depth, prefix, sizes)] if sizes else []
    halves = (
        {a: n for a, n in sizes.items() if a >> (62 - depth) & 1 == bit}
        for bit in (0, 1)
    )
    child_buckets = (
        split(half, max_bytes, depth + 1, 2 * prefix + bit)
        for bit, half in enumerate(halves)
    )
    return [bucket for buckets in child_buckets for bucket in buckets]


def test_only_oversized_buckets_split(shuffling_spark):
    rng = random.Random(0)
    sizes = {rng.getrandbits(63): rng.randint(0, 60) for _ in range(2000)}
    sizes |= {1 << 62: 500, 1 << 62 | 1 << 40: 100, (1 << 63) - 1: 100}
    rows = [(address, 1, n_bytes) for address, n_bytes in sizes.items()]
    rows = table(shuffling_spark, rows, "address bigint, n_docs bigint, n_bytes bigint")
    directory = build_directory(rows, 100)
    expected = list(enumerate(split(sizes, 100)))
    assert collect_sorted_rows(
        directory.select("shard", "depth", "prefix", "n_docs", "n_bytes")
    ) == [
        (shard, *bucket, len(doc_sizes), sum(doc_sizes.values()))
        for shard, (*bucket, doc_sizes) in expected
    ]
    actual = collect_sorted_rows(look_up(rows.select("address"), directory))
    assert actual == sorted(
        (address, shard) for shard, (*_, doc_sizes) in expected for address in doc_sizes
    )


def test_shards_preserve_all_rows_and_respect_size_limit(shuffling_spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((i, generate_text(i, 30)) for i in range(100))]
    rows += [(777, "one row many times over")] * 400 + [
        (None, generate_text(i, 30)) for i in range(40)
    ]
    docs = corpus(shuffling_spark, rows)
    shards, directory = write_shards(docs, f"{tmp_path}/out", 4000)
    assert sorted(shards.columns) == sorted(docs.columns)
    assert Counter(collect_sorted_rows(shards.select("doc_id", "text"))) == Counter(
        rows
    )

    sizes_by_shard = defaultdict(list)
    for row in shards.collect():
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(doc_sizes) <= 4000 or len(doc_sizes) == 1
        for doc_sizes in sizes_by_shard.values()
    )
    directory_stats = {
        row.shard: (row.n_docs, row.n_bytes) for row in directory.collect()
    }
    assert directory_stats == {
        shard: (len(doc_sizes), sum(doc_sizes))
        for shard, doc_sizes in sizes_by_shard.items()
    }
    assert len(list(tmp_path.glob("out/shards/shard=*/*.parquet"))) == len(
        sizes_by_shard
    )

    regular_docs = shards.filter("doc_id < 100").select(
        hash_address("doc_id").alias("address"), "shard"
    )
    assert collect_sorted_rows(
        look_up(regular_docs.drop("shard"), directory)
    ) == collect_sorted_rows(regular_docs)


def test_handles_empty_input_and_rejects_existing_path(spark, tmp_path):
    shards, directory = write_shards(corpus(spark, []), f"{tmp_path}/out")
    assert shards.collect() == directory.collect() == []
    with pytest.raises(ValueError, match="already exists"):
        write_shards(corpus(spark, []), f"{tmp_path}/out")
