"""DuckDB SQL equivalents of the route queries."""

FLIGHTS = (
    "SELECT nullif(origin, '') AS origin, nullif(dest, '') AS dest FROM flight_routes"
)


def route_ranks(iterations: int) -> str:
    """Build the ``flights``, ``origins`` and ``ranks`` CTEs; ``ranks`` includes every iteration."""
    return f"""
        flights AS ({FLIGHTS}),
        origins AS (
            SELECT origin, count(*) AS out_degree FROM flights WHERE origin IS NOT NULL GROUP BY 1
        ),
        shares AS (
            SELECT origin, dest, 1 / out_degree AS share FROM flights JOIN origins USING (origin)
            WHERE dest IN (SELECT origin FROM origins)
            UNION ALL
            SELECT origin, origin, 0 FROM origins
        ),
        ranks (iteration, airport, route_rank) AS (
            SELECT 0, origin, 10::DOUBLE FROM origins
            UNION ALL
            SELECT iteration + 1, dest,
                0.15 / (SELECT count(*) FROM flights) + 0.85 * sum(route_rank * share)
            FROM ranks JOIN shares ON airport = origin
            WHERE iteration < {iterations}
            GROUP BY iteration, dest
        )
    """


ROUTE_OUT_DEGREE_JOIN = f"""
    SELECT origin, dest, count(*) OVER (PARTITION BY origin) AS out_degree, 10::DOUBLE AS start_rank
    FROM ({FLIGHTS}) WHERE origin IS NOT NULL
"""

BUSIEST_AIRPORT_INLINKS = f"""
    WITH flights AS ({FLIGHTS})
    SELECT * FROM flights WHERE dest = (
        SELECT dest FROM flights WHERE dest IS NOT NULL
        GROUP BY dest ORDER BY count(*) DESC, dest LIMIT 1
    )
"""

AIRPORT_RANK_FEEDERS = f"""
    WITH RECURSIVE {route_ranks(10)},
    feeders AS (
        SELECT dest, origin, count(*) AS n_flights, count(*) * route_rank / out_degree AS mass
        FROM flights JOIN origins USING (origin) JOIN ranks ON airport = origin AND iteration = 10
        WHERE dest IS NOT NULL
        GROUP BY dest, origin, route_rank, out_degree
    )
    SELECT *, sum(mass) OVER (PARTITION BY dest) AS inlink_mass,
        row_number() OVER (PARTITION BY dest ORDER BY round(mass, 9) DESC, origin) AS position
    FROM feeders
"""

ROUTE_RANK_RESUME = f"""
    WITH RECURSIVE {route_ranks(20)}
    SELECT airport, max(route_rank) FILTER (iteration = 10) AS saved_rank,
        max(route_rank) FILTER (iteration = 20) AS route_rank
    FROM ranks GROUP BY airport
"""

ROUTE_PAGERANK_CONVERGED = """
    WITH RECURSIVE
    pairs AS (
        SELECT origin, dest, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
        FROM flight_routes WHERE origin <> '' AND dest <> '' GROUP BY origin, dest
    ),
    airports AS (SELECT origin AS airport FROM pairs UNION SELECT dest FROM pairs),
    shares AS (SELECT * FROM pairs UNION ALL SELECT airport, airport, 0 FROM airports),
    ranks (iteration, airport, mass) AS (
        SELECT 0, airport, 1::DOUBLE FROM airports
        UNION ALL
        SELECT iteration + 1, dest, 0.15 + 0.85 * sum(mass * share)
        FROM ranks JOIN shares ON airport = origin WHERE iteration < 200 GROUP BY iteration, dest
    )
    SELECT airport, mass / sum(mass) OVER () AS pagerank FROM ranks WHERE iteration = 200
"""
