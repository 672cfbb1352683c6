"""Connected components by randomised contraction.

Each iteration relabels every vertex with the smallest hash reachable through the edges of any
single task. Vertices with the same label are connected and are merged. The reachable set includes
all neighbours, which is enough to eliminate a constant fraction of the vertices per iteration, even
in path graphs (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). The iteration count is therefore at most logarithmic, and all but the first few are cheap.
``xxhash64`` is collision-free on 64-bit integers, so disconnected vertices are never merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmesh.graph.structure import Graph, to_undirected_edges
from quillmesh.operators.joins import LookupTable
from quillmesh.scratch import materialize, materialize_with_metrics, refresh_statistics
from quillmesh.session import distribute_package

# A task merges at most 200,000 edges at a time, regardless of the session's Arrow batch size.
_BATCHES_IN_MEMORY = 20
_LINKS_PER_BATCH = 10_000


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots`` after adding edges. A set's root is its smallest vertex."""
    roots, src, dst = roots.copy(), roots[src], roots[dst]
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def _find_block_components(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    def concat_columns(*names: str) -> np.ndarray:
        return np.concatenate(
            [batch[name].to_numpy() for name in names for batch in block]
        )

    hashes, endpoints = np.unique(
        concat_columns("hash_a", "hash_b"), return_inverse=True
    )
    roots = merge_roots(np.arange(len(hashes)), *endpoints.reshape(2, -1))
    vertices = hashes.copy()
    vertices[endpoints] = concat_columns("a", "b")
    return pa.record_batch(
        {"vertex": vertices, "merged": hashes[roots], "links": np.bincount(endpoints)}
    )


def _compute_local_merges(
    at_a_time: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_slices = (
        batch.slice(start, _LINKS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _LINKS_PER_BATCH)
    )
    while block := list(islice(batch_slices, at_a_time)):
        yield _find_block_components(block)


def _choose_merges(links: DataFrame) -> LookupTable:
    """Map each ``vertex`` to its contracted vertex (``merged``) and its degree (``neighbours``)."""
    merge_partition = partial(_compute_local_merges, _BATCHES_IN_MEMORY)
    distribute_package(links.sparkSession)
    merges = (
        links.select(
            "a", "b", F.xxhash64("a").alias("hash_a"), F.xxhash64("b").alias("hash_b")
        )
        .mapInArrow(merge_partition, "vertex bigint, merged bigint, links bigint")
        .groupBy("vertex")
        .agg(F.min("merged").alias("merged"), F.sum("links").alias("neighbours"))
    )
    return LookupTable(merges, "vertex", "neighbours")


def component_labels(links: DataFrame, iteration: int = 1) -> DataFrame:
    """Assign a component ``label`` to each ``vertex``, given integer endpoints ``a`` and ``b``.

    A label holds the iteration in which contraction finished and the final contracted vertex.
    Labels propagate back from the contracted graph, so each join is only as large as the graph at
    that recursion level.
    """
    merges = _choose_merges(links)
    for endpoint in ("a", "b"):
        links = merges.attach(
            links, endpoint, F.col("merged").alias(f"new_{endpoint}")
        ).drop(endpoint)
    contracted, metrics = materialize_with_metrics(
        refresh_statistics(to_undirected_edges(links, "new_a", "new_b"), iteration)
    )
    terminal_label = F.struct(F.lit(iteration).alias("iteration"), "merged")
    if not metrics["rows"]:
        return merges.table.select("vertex", terminal_label.alias("label"))

    contracted_labels = component_labels(contracted, iteration + 1).withColumnRenamed(
        "vertex", "merged"
    )
    groups = (
        merges.table.groupBy("merged").count().join(contracted_labels, "merged", "left")
    )
    labels = LookupTable(
        groups.withColumn("label", F.coalesce("label", terminal_label)),
        "merged",
        "count",
    )
    return labels.attach(merges.table, "merged", "label").select("vertex", "label")


def connected_components(graph: Graph) -> DataFrame:
    """Return the ``component`` (its smallest member id) and ``component_size`` for each ``id``.

    Edge direction is ignored. A vertex with only self-loops forms a singleton component.
    """
    singleton_label = F.struct(
        F.lit(0).alias("iteration"), F.col("vertex").alias("merged")
    )
    labelled = graph.vertices.join(component_labels(graph.links), "vertex", "left")
    members = materialize(
        labelled.select("id", F.coalesce("label", singleton_label).alias("label"))
    )
    components = members.groupBy("label").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    component_lookup = LookupTable(components, "label", "component_size")
    return component_lookup.attach(
        members, "label", "component", "component_size"
    ).drop("label")


def component_sizes(components: DataFrame) -> DataFrame:
    """Return each ``component`` and its ``component_size`` from :func:`connected_components`."""
    return components.filter(F.col("id") == F.col("component")).select(
        "component", "component_size"
    )
