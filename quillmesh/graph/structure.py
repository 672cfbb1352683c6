"""Directed multigraph representation, built once and shared by the algorithms in this package."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.operators.hashing import unique_numbering
from quillmesh.operators.joins import HotKeys, LookupTable
from quillmesh.scratch import materialize


def count_pairs(edges: DataFrame) -> DataFrame:
    """Aggregate duplicate edges into one row per (``src``, ``dst``) with an ``n_edges`` count."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("n_edges"))


def get_incoming_edges(edges: DataFrame, vertex: Column | str) -> DataFrame:
    """Return all incoming edges of a vertex, including duplicates."""
    return edges.filter(F.col("dst") == vertex)


def _weighted_degrees(pairs: DataFrame) -> DataFrame:
    """Compute ``n_edges``-weighted degrees and outgoing pair counts (``out_pairs``) per ``id``."""
    return (
        pairs.selectExpr(
            "stack(2, src, n_edges, 0L, dst, 0L, n_edges) AS (id, leaving, arriving)"
        )
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.sum("leaving").alias("out_degree"),
            F.sum("arriving").alias("in_degree"),
            F.count_if(F.col("leaving") > 0).alias("out_pairs"),
        )
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Compute ``out_degree`` and ``in_degree`` per ``id``. A self-loop counts once in each."""
    return _weighted_degrees(edges.selectExpr("src", "dst", "1L AS n_edges")).drop(
        "out_pairs"
    )


def to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return deduplicated undirected edges with ``a`` < ``b``, excluding self-loops."""
    ordered = edges.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two (``vertex``, ``neighbour``) rows, one per direction."""
    return edges.select(F.stack(F.lit(2), "a", "b", "b", "a")).toDF(
        "vertex", "neighbour"
    )


class Graph:
    """A graph built from ``src`` and ``dst`` columns, including duplicate edges and self-loops.

    Rows with a null source are ignored. Rows with a null destination are not traversed but count
    towards the source's out-degree. Algorithms use a 64-bit ``vertex`` number in place of the id.
    """

    def __init__(self, edges: DataFrame) -> None:
        self._all_pairs = materialize(count_pairs(edges))
        self.pairs = self._all_pairs.filter(F.col("src").isNotNull())
        self._ids = LookupTable(_weighted_degrees(self.pairs), "id", "out_pairs")
        self._number = unique_numbering(self._ids.table, "id")
        self.vertex_count: int = self._ids.totals["rows"]
        self.pair_count: int = self._ids.totals["load"] or 0

    @cached_property
    def row_count(self) -> int:
        """The number of rows in the edge table, including those with a null endpoint."""
        return self._all_pairs.agg(F.sum("n_edges")).first()[0] or 0

    @property
    def vertices(self) -> DataFrame:
        """One row per ``id`` with ``out_degree``, ``in_degree``, ``out_pairs`` and ``vertex``."""
        return self._ids.table.withColumn("vertex", self._number("id"))

    @property
    def hot_sources(self) -> HotKeys | None:
        """The vertex numbers with too many outgoing edges for a single task, if any."""
        hot_ids = self._ids.hot_keys
        return hot_ids.renamed(self._number("key")) if hot_ids else None

    @property
    def arcs(self) -> DataFrame:
        """The distinct pairs of ``src`` and ``dst`` as vertex numbers, with their ``n_edges``."""
        non_null_pairs = self.pairs.filter(F.col("dst").isNotNull())
        return non_null_pairs.withColumns(
            {"src": self._number("src"), "dst": self._number("dst")}
        )

    @cached_property
    def links(self) -> DataFrame:
        """The simple undirected graph, as pairs of vertex numbers ``a`` < ``b``."""
        return materialize(to_undirected_edges(self.arcs, "src", "dst"))
