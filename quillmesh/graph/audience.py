"""Estimate how many vertices can reach each vertex within two hops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmesh.operators.joins import LookupTable
from quillmesh.scratch import materialize


def estimate_audience(edges: DataFrame, precision: int = 11) -> DataFrame:
    """Return the exact ``followers`` count and estimated ``audience`` for each followed ``id``.

    A vertex's audience is every other vertex that follows it or one of its followers. Enumerating
    these pairs is quadratic around hubs, so each vertex propagates a HyperLogLog sketch of its
    followers instead. A sketch has at most 2**``precision`` registers; 11 gives about 2% error.
    """
    follows = materialize(
        edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    # The ``circle`` sketch covers a vertex and its followers. It always includes the vertex itself,
    # with or without mutual follows, so exactly 1 is subtracted from the final estimate.
    members = follows.selectExpr("""stack(
            3,
            dst, src, 1, 0,
            dst, dst, 0, 0,
            src, src, 0, 1
        ) AS (id, member, inward, outward)""")
    sketches = members.groupBy("id").agg(
        F.hll_sketch_agg("member", precision).alias("circle"),
        F.sum("inward").alias("followers"),
        F.sum("outward").alias("followed"),
    )
    sketch_lookup = LookupTable(sketches, "id", "followed")
    follower_sketches = sketch_lookup.attach(follows, "src", "circle").select(
        F.col("dst").alias("id"), "circle"
    )
    own_sketches = sketch_lookup.table.filter(F.col("followers") > 0).drop("followed")
    audience_size = F.hll_sketch_estimate(F.hll_union_agg("circle")) - 1
    return (
        own_sketches.unionByName(follower_sketches, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("followers").alias("followers"), audience_size.alias("audience"))
        .withColumn("audience", F.greatest("audience", "followers"))
    )
