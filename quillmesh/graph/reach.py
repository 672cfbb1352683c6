"""Reverse reachability: breadth-first search along incoming edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmesh.graph.structure import Graph
from quillmesh.operators.joins import LookupTable
from quillmesh.operators.ordering import number_rows
from quillmesh.scratch import store

_FRONTIERS_PER_TABLE = 8

# Searches in a batch (``team``) share one row per vertex, with one bit each in ``searches``.
_TEAM_SIZE = 64


def _filter_unvisited(candidates: DataFrame, reached: DataFrame) -> DataFrame:
    """Merge candidate bitmasks by ``id`` and ``team``, keeping only searches not in ``reached``."""
    visited = reached.select("id", "team", F.col("searches").alias("known"))
    unvisited_mask = F.expr("bit_or(searches) & ~coalesce(bit_or(known), 0)").alias(
        "searches"
    )
    combined = candidates.unionByName(visited, allowMissingColumns=True)
    return combined.groupBy("id", "team").agg(unvisited_mask).filter("searches != 0")


def _multi_source_bfs(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return the ``searches`` bitmask of first visits for each ``id``, ``team`` and ``hops``."""
    reached = newly_reached = store(sources.withColumn("hops", F.lit(0)), "frontier")
    in_degrees = graph.vertices.filter("in_degree > 0").select("id", "in_degree")
    in_degree_lookup = LookupTable(in_degrees, "id", "in_degree")
    with in_degree_lookup.repeatedly(
        graph.pairs.select("src", "dst"), "dst"
    ) as join_edges:
        for hops in count(1):
            # The frontier needs no per-key load estimates when the edges are already partitioned.
            if in_degree_lookup.is_small:
                weighted = in_degree_lookup.attach(newly_reached, "id", "in_degree")
            else:
                weighted = newly_reached.withColumn("in_degree", F.lit(1))
            frontier = LookupTable(
                weighted.drop("hops"), "id", "in_degree", repeated_keys=True
            )
            if not frontier.totals["rows"]:
                return reached
            in_edges = join_edges(frontier, "team", "searches")
            unvisited = _filter_unvisited(
                in_edges.selectExpr("src AS id", "team", "searches"), reached
            )
            newly_reached = store(unvisited.withColumn("hops", F.lit(hops)), "frontier")
            reached = reached.unionByName(newly_reached)
            if hops % _FRONTIERS_PER_TABLE == 0:
                reached = store(reached, "reached")


def reach(graph: Graph, origins: DataFrame) -> DataFrame:
    """Find all vertices with a path to each ``id`` in ``origins``.

    Returns the ``origin``, the vertex ``id`` and the shortest path length in ``hops``. An origin
    reaches itself in 0 hops. All searches advance together, with one join per hop, until none
    finds new vertices. Edges are shuffled at most once, with high-degree vertices salted to
    mitigate skew, and up to 64 searches are packed into a single row per edge.
    """
    indexed_origins = number_rows(
        origins.select("id").distinct(), [], "number", start=0
    )
    batch_expr = f"number div {_TEAM_SIZE}"
    mask_expr = f"shiftleft(1L, int(number % {_TEAM_SIZE}))"
    reached = _multi_source_bfs(
        graph,
        indexed_origins.selectExpr(
            "id", f"{batch_expr} AS team", f"{mask_expr} AS searches"
        ),
    )

    origin_lookup = LookupTable(
        indexed_origins.withColumn("reach", F.lit(graph.vertex_count)),
        "number",
        "reach",
    )
    last_bit = min(_TEAM_SIZE, max(1, origin_lookup.totals["rows"])) - 1
    visits = (
        reached.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(last_bit))))
        .filter("bit_get(searches, bit) = 1")
        .selectExpr(f"team * {_TEAM_SIZE} + bit AS number", "id", "hops")
    )
    visits_with_origin = origin_lookup.attach(
        visits, "number", F.col("id").alias("origin")
    )
    return visits_with_origin.select("origin", "id", "hops")
