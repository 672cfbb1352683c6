"""Airport centrality jobs and queries over ``flight_routes`` (one row per flight).

Airport codes are case- and whitespace-sensitive, and empty codes are treated as null.

*Route rank* is a variant of PageRank. Every origin starts at 10, and each iteration sets it to
``0.15 / flights + 0.85 * inflow``. Only origins are ranked, and ranks are not normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmesh.functions.text import empty_to_null
from quillmesh.graph.ranking import (
    DAMPING,
    RankFlow,
    converged_pagerank,
    inlink_mass,
    source_rank,
)
from quillmesh.graph.structure import Graph, get_incoming_edges
from quillmesh.operators.joins import LookupTable
from quillmesh.operators.ordering import (
    order_by_score,
    number_rows,
    number_within_groups,
)
from quillmesh.scratch import new_scratch_path, store
from quillmesh.sources import filesystem
from quillmesh.sources.files import read_named_columns
from quillmesh.sources.reports import write_text_report
from quillmesh.sources.snapshots import get_latest_snapshot, write_snapshot
from quillmesh.sources.tables import read_table, write_with_quarantine

START_RANK = 10.0
ITERATIONS = 10

_SAVED_RANKS = "airport string, route_rank double, iteration int"


def read_route_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``ORIGIN`` and ``DEST`` by header name, regardless of each file's column order."""
    return read_named_columns(spark, path, ["origin", "dest"])


def _routes_to_edges(routes: DataFrame) -> DataFrame:
    return routes.select(
        empty_to_null("origin").alias("src"), empty_to_null("dest").alias("dst")
    )


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _routes_to_edges(read_table(spark, data_dir, "flight_routes"))


def _base_rank(graph: Graph) -> float:
    return (1 - DAMPING) / max(graph.row_count, 1)


def route_rank(graph: Graph, iterations: int = ITERATIONS) -> DataFrame:
    """Compute the route rank of every origin, returning ``id`` and ``rank``."""
    with RankFlow(graph) as flow:
        return source_rank(graph, flow, START_RANK, _base_rank(graph), iterations)


def run_route_rank(
    spark: SparkSession, routes_csv: str, iterations: int, output: str
) -> DataFrame:
    """Rank the airports in a route CSV and write "airport rank" lines in descending rank order."""
    if iterations < 0:
        raise ValueError(f"iterations must not be negative, not {iterations}")
    filesystem.require_path_absent(spark, output)
    ranks = route_rank(
        Graph(_routes_to_edges(read_route_csv(spark, routes_csv))), iterations
    )
    report = number_rows(
        ranks.toDF("airport", "route_rank"), order_by_score("route_rank", "airport")
    )
    write_text_report(
        report, F.concat_ws(" ", "airport", "route_rank"), ["position"], output
    )
    return report


def run_resumable_route_rank(
    routes: DataFrame, iterations: int, state: str, save_every: int = ITERATIONS
) -> DataFrame:
    """Rank airports, writing snapshots to the ``state`` directory periodically and on completion.

    A later run over the same routes resumes from the latest complete snapshot.
    Returns the saved ``airport``, ``route_rank`` and ``iteration``.
    """
    if iterations < 1 or save_every < 1:
        raise ValueError("iterations and save_every must be at least 1")
    spark = routes.sparkSession
    read_ranks = spark.read.schema(_SAVED_RANKS).parquet
    snapshot = get_latest_snapshot(spark, state, up_to=iterations)
    if snapshot and snapshot.number == iterations:
        return read_ranks(snapshot.path)

    graph = Graph(_routes_to_edges(routes))
    with RankFlow(graph) as flow:
        for start_iteration in range(
            snapshot.number if snapshot else 0, iterations, save_every
        ):
            initial_ranks = (
                read_ranks(snapshot.path).toDF("id", "rank", "iteration")
                if snapshot
                else START_RANK
            )
            end_iteration = min(start_iteration + save_every, iterations)
            ranks = source_rank(
                graph,
                flow,
                initial_ranks,
                _base_rank(graph),
                end_iteration - start_iteration,
            )
            snapshot_ranks = ranks.toDF("airport", "route_rank").withColumn(
                "iteration", F.lit(end_iteration)
            )
            snapshot = write_snapshot(
                spark, state, end_iteration, snapshot_ranks.write.parquet
            )
    return read_ranks(snapshot.path)


def load_route_pairs(spark: SparkSession, routes_csv: str, output: str) -> DataFrame:
    """Write ``n_flights`` per airport pair, quarantining pairs with a missing airport code."""
    flights = read_route_csv(spark, routes_csv)
    pairs = flights.groupBy("origin", "dest").agg(F.count("*").alias("n_flights"))
    has_both_codes = F.col("origin").isNotNull() & F.col("dest").isNotNull()
    valid_pairs, _ = write_with_quarantine(pairs, has_both_codes, output)
    return valid_pairs


def run_traffic_report(spark: SparkSession, routes_csv: str, output: str) -> DataFrame:
    """Count departures, arrivals, and distinct destinations and origins per airport.

    Writes the ``pairs`` and ``airports`` tables under ``output``, quarantining pairs with a missing
    airport code. Counts include duplicate flights and self-loops.
    """
    filesystem.require_path_absent(spark, output)
    endpoints = load_route_pairs(spark, routes_csv, f"{output}/pairs").selectExpr(
        "stack(2, origin, n_flights, 0L, dest, 0L, n_flights) AS (airport, leaving, arriving)"
    )
    airports = endpoints.groupBy("airport").agg(
        F.sum("leaving").alias("departures"),
        F.sum("arriving").alias("arrivals"),
        F.count_if(F.col("leaving") > 0).alias("n_destinations"),
        F.count_if(F.col("arriving") > 0).alias("n_origins"),
    )
    return store(airports, "airports", f"{output}/airports")


def route_out_degree_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with a non-null origin, adding that origin's out-degree and initial rank."""
    flights = (
        _read_edges(spark, data_dir).toDF("origin", "dest").dropna(subset="origin")
    )
    out_degrees = flights.groupBy("origin").agg(F.count("*").alias("out_degree"))
    joined = LookupTable(out_degrees, "origin", "out_degree").attach(
        flights, "origin", "out_degree"
    )
    return joined.withColumn("start_rank", F.lit(START_RANK))


def busiest_airport_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights into the airport with the most arrivals, breaking ties by lowest code."""
    flights = _read_edges(spark, data_dir)
    arrivals = flights.dropna(subset="dst").groupBy("dst").count()
    busiest_airport = arrivals.orderBy(F.desc("count"), "dst").select("dst").limit(1)
    return get_incoming_edges(flights, busiest_airport.scalar()).toDF("origin", "dest")


def airport_rank_feeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's inbound origins by their route rank contribution."""
    graph = Graph(_read_edges(spark, data_dir))
    contributions = inlink_mass(graph, route_rank(graph)).select(
        F.col("dst").alias("dest"),
        F.col("src").alias("origin"),
        F.col("n_edges").alias("n_flights"),
        "mass",
        "inlink_mass",
    )
    return number_within_groups(
        contributions, ["dest"], order_by_score("mass", "origin")
    )


def route_rank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route ranks after 10 iterations and after resuming from that snapshot to 20."""
    routes = read_table(spark, data_dir, "flight_routes")
    state_dir = new_scratch_path(spark, "route-ranks")
    first_run_ranks = run_resumable_route_rank(routes, ITERATIONS, state_dir)
    resumed_ranks = run_resumable_route_rank(routes, 2 * ITERATIONS, state_dir)
    saved_ranks = first_run_ranks.select(
        "airport", F.col("route_rank").alias("saved_rank")
    )
    return saved_ranks.join(resumed_ranks.drop("iteration"), "airport")


def route_pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run standard PageRank to convergence over all airports, weighting edges by flight count."""
    graph = Graph(_read_edges(spark, data_dir).dropna())
    return converged_pagerank(graph).withColumnRenamed("id", "airport")
