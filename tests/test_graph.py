"""Test graph metrics against brute-force references, with and without broadcast joins."""

import math
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillmesh.graph import components
from quillmesh.graph import reach as searching
from quillmesh.graph.audience import estimate_audience
from quillmesh.graph.components import connected_components
from quillmesh.graph.reach import reach
from quillmesh.graph.structure import Graph
from quillmesh.plans.routes import route_rank
from tests.support import table, collect_sorted_rows

SMALL_GRAPH = ["12", "21", "23", "31", "34", "34", "56", "77"]
SMALL_ROUTES = ["AB", "AB", "AC", "BA", "CA", "CD", "EA"]


def make_edges_df(spark, edges):
    return table(spark, map(tuple, edges), "src string, dst string")


@pytest.fixture(scope="module")
def edges():
    """Generate the edges of a skewed graph.

    Two hubs have a third of the edges each. The rest form dense clusters, a long chain,
    small disconnected components and self-loops.
    """
    rng = random.Random(3)
    followers = [str(n) for n in range(3_000)]
    members = rng.choices(range(600), k=2_500)
    cluster_edges = [(str(n), str(n - n % 20 + rng.randrange(20))) for n in members]
    chain = [f"c{n}" for n in rng.sample(range(300), 300)]
    small_component_edges = [(f"i{n}", f"i{rng.randrange(200)}") for n in range(100)]
    hub_edges = [
        *((follower, "star") for follower in followers),
        *(("bulk", follower) for follower in followers),
        ("star", "bulk"),
    ]
    return [
        *hub_edges,
        *cluster_edges,
        *zip(chain, chain[1:]),
        *small_component_edges,
        ("alone", "alone"),
    ]


@pytest.fixture(scope="module")
def neighbours(edges):
    adjacency = {vertex: set() for edge in edges for vertex in edge}
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


@pytest.fixture(scope="module")
def triangles(neighbours):
    return {
        vertex: sum(len(adjacent & neighbours[other]) for other in adjacent) // 2
        for vertex, adjacent in neighbours.items()
    }


@pytest.fixture(scope="module", params=["spark", "shuffling_spark"])
def graph(request, edges):
    return Graph(make_edges_df(request.getfixturevalue(request.param), edges))


def check_components(graph, neighbours):
    expected = {}
    for min_vertex in sorted(neighbours):
        if min_vertex not in expected:
            members, frontier = set(), {min_vertex}
            while frontier:
                members |= frontier
                frontier = {
                    other for vertex in frontier for other in neighbours[vertex]
                } - members
            expected.update(dict.fromkeys(members, (min_vertex, len(members))))
    actual = connected_components(graph).collect()
    assert len(actual) == len(expected)
    assert {row.id: (row.component, row.component_size) for row in actual} == expected


def test_components_match_brute_force(graph, neighbours):
    check_components(graph, neighbours)


def test_components_with_small_arrow_batches(spark, edges, neighbours, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    monkeypatch.setattr(components, "_BATCHES_IN_MEMORY", 1)
    check_components(Graph(make_edges_df(session, edges)), neighbours)


def test_task_memory_does_not_grow_with_batch_count():
    def measure_peak_memory(n_batches):
        rng = np.random.default_rng(0)
        endpoints = (rng.integers(1 << 40, size=(2, 10_000)) for _ in range(n_batches))
        batches = (
            pa.record_batch({"a": a, "b": b, "hash_a": -a, "hash_b": -b})
            for a, b in endpoints
        )
        tracemalloc.start()
        try:
            merges = components._compute_local_merges(
                components._BATCHES_IN_MEMORY, batches
            )
            assert (
                sum(batch["links"].to_numpy().sum() for batch in merges)
                == 20_000 * n_batches
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(160) < 1.2 * measure_peak_memory(40)


def test_task_memory_does_not_grow_with_batch_size():
    def measure_peak_memory(n_edges):
        a, b = np.random.default_rng(0).integers(1 << 40, size=(2, n_edges))
        batches = iter([pa.record_batch({"a": a, "b": b, "hash_a": -a, "hash_b": -b})])
        tracemalloc.start()
        try:
            merges = components._compute_local_merges(
                components._BATCHES_IN_MEMORY, batches
            )
            assert (
                sum(batch["links"].to_numpy().sum() for batch in merges) == 2 * n_edges
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(1_600_001) < 1.2 * measure_peak_memory(400_001)


def test_splitting_arrow_batch_preserves_components(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000000")
    monkeypatch.setattr(components, "_BATCHES_IN_MEMORY", 1)
    ids_df = session.range(25_001, numPartitions=1).filter("id != 12500")
    labels_df = components.component_labels(ids_df.selectExpr("id AS a", "id + 1 AS b"))
    chains_df = labels_df.groupBy("label").agg(
        F.min("vertex"), F.max("vertex"), F.count("*")
    )
    assert collect_sorted_rows(chains_df.drop("label")) == [
        (0, 12_500, 12_501),
        (12_501, 25_001, 12_501),
    ]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_audience_estimate(request, session, edges):
    followers = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            followers[dst].add(src)
    actual = estimate_audience(
        make_edges_df(request.getfixturevalue(session), edges)
    ).collect()
    assert {row.id: row.followers for row in actual} == {
        k: len(v) for k, v in followers.items()
    }
    for row in actual:
        direct_followers = followers[row.id]
        audience = direct_followers.union(
            *(followers.get(other, ()) for other in direct_followers)
        ) - {row.id}
        assert row.audience >= row.followers
        assert row.audience == pytest.approx(len(audience), rel=0.1)


@pytest.mark.parametrize(
    ("iterations", "ranks"),
    [
        (0, [10, 10, 10, 10]),
        (1, [21.271429, 5.688095, 2.854762, 0.021429]),
        (2, [6.087798, 12.075238, 6.048333, 0.021429]),
    ],
)
def test_route_rank_matches_worked_example(spark, iterations, ranks):
    actual = dict(
        route_rank(Graph(make_edges_df(spark, SMALL_ROUTES)), iterations).collect()
    )
    assert actual == pytest.approx(dict(zip("ABCE", ranks, strict=True)), abs=1e-6)


def test_reach_traverses_reversed_edges_to_any_depth(spark):
    chain = [(str(n + 1), str(n)) for n in range(10)]
    graph = Graph(
        make_edges_df(spark, [*chain, ("0", "0"), ("0", "x"), ("2", "0"), ("9", "10")])
    )
    actual = collect_sorted_rows(
        reach(graph, table(spark, [("0",), ("9",)], "id string"))
    )
    expected_from_zero = [("0", str(n), n - (n > 1)) for n in range(11)]
    assert actual == sorted([*expected_from_zero, ("9", "9", 0), ("9", "10", 1)])


def test_multi_source_bfs_shares_frontier_rows(shuffling_spark, monkeypatch):
    sources = [f"o{n}" for n in range(70)]
    followers = [f"f{n}" for n in range(1_100)]
    follow_edges = [
        *(("hub", source) for source in sources),
        *((follower, "hub") for follower in followers),
    ]
    frontiers, original_store = [], searching.store

    def store_spy(*args):
        frontiers.append(original_store(*args))
        return frontiers[-1]

    monkeypatch.setattr(searching, "store", store_spy)
    sources_df = table(
        shuffling_spark,
        [(source,) for source in [*sources, "o1", "absent"]],
        "id string",
    )
    actual = collect_sorted_rows(
        reach(Graph(make_edges_df(shuffling_spark, follow_edges)), sources_df)
    )
    distances = [("hub", 1), *((follower, 2) for follower in followers)]
    expected = [
        (source, *visit) for source in sources for visit in [(source, 0), *distances]
    ]
    assert actual == sorted([*expected, ("absent", "absent", 0)])
    assert max(frontier.count() for frontier in frontiers) == 2 * len(followers)
