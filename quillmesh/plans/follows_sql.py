"""DuckDB SQL reference implementations of the follow-graph queries."""

EDGES = "SELECT src, dst FROM follow_edges WHERE src <> '' AND dst <> ''"


def build_graph_metrics_cte(edges_sql: str = EDGES) -> str:
    """Build a WITH clause whose final CTE, ``profiles``, has the graph metrics of each account."""
    return f"""
    WITH RECURSIVE
    edges AS ({edges_sql}),
    degrees AS (
        SELECT id, sum(leaving)::BIGINT AS out_degree, sum(1 - leaving)::BIGINT AS in_degree
        FROM (SELECT src AS id, 1 AS leaving FROM edges UNION ALL SELECT dst, 0 FROM edges)
        GROUP BY id
    ),
    shares AS (
        SELECT src, dst, 1 / out_degree AS share FROM edges JOIN degrees ON id = src
        UNION ALL
        SELECT id, id, 0 FROM degrees
    ),
    ranks (iteration, id, mass) AS (
        SELECT 0, id, 1::DOUBLE FROM degrees
        UNION ALL
        SELECT iteration + 1, dst, 0.15 + 0.85 * sum(mass * share)
        FROM ranks JOIN shares ON id = src WHERE iteration < 10 GROUP BY iteration, dst
    ),
    pageranks AS (SELECT id, mass / avg(mass) OVER () AS pagerank FROM ranks WHERE iteration = 10),
    links AS (
        SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst
    ),
    sides AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
    components (id, component) USING KEY (id) AS (
        SELECT id, id FROM degrees
        UNION ALL
        SELECT b, min(changed.component)
        FROM components AS changed
        JOIN sides ON changed.id = a
        JOIN recurring.components AS known ON known.id = b
        WHERE changed.component < known.component
        GROUP BY b
    ),
    corners AS (
        SELECT unnest([x.a, x.b, y.b]) AS id
        FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b
    ),
    triangles AS (
        SELECT id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles
        FROM degrees
        LEFT JOIN (SELECT a AS id, count(*) AS neighbours FROM sides GROUP BY a) USING (id)
        LEFT JOIN (SELECT id, count(*) AS triangles FROM corners GROUP BY id) USING (id)
    ),
    profiles AS (
        SELECT id, out_degree, in_degree, pagerank, component,
            count(*) OVER (PARTITION BY component) AS component_size, neighbours, triangles,
            if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
        FROM degrees JOIN pageranks USING (id) JOIN components USING (id) JOIN triangles USING (id)
    )
    """


FOLLOW_DEGREES = f"{build_graph_metrics_cte()} SELECT * FROM degrees"
FOLLOW_PAGERANK = f"{build_graph_metrics_cte()} SELECT * FROM pageranks"
FOLLOW_COMPONENTS = f"{build_graph_metrics_cte()} SELECT * FROM components"
FOLLOW_TRIANGLE_COUNTS = (
    f"{build_graph_metrics_cte()} SELECT id, triangles FROM triangles"
)
FOLLOW_ACCOUNT_PROFILE = f"{build_graph_metrics_cte()} SELECT * FROM profiles"

FOLLOWER_RANKING_EXPORT = f"""
    {build_graph_metrics_cte()}
    SELECT id, in_degree, row_number() OVER (ORDER BY in_degree DESC, id) AS position,
        id || ' ' || in_degree AS line
    FROM degrees WHERE in_degree > 0
"""

FOLLOW_LARGEST_COMPONENTS = f"""
    {build_graph_metrics_cte()}
    SELECT component, count(*) AS component_size,
        row_number() OVER (ORDER BY count(*) DESC, component)::INT AS position
    FROM components GROUP BY component QUALIFY position <= 5
"""

FOLLOW_COMPONENT_SUMMARY = f"""
    {build_graph_metrics_cte()}
    SELECT component, count(*) AS n_accounts, sum(out_degree)::BIGINT AS n_edges,
        first(id ORDER BY in_degree DESC, id) AS top_account, max(in_degree) AS top_in_degree,
        row_number() OVER (ORDER BY count(*) DESC, component) AS position
    FROM components JOIN degrees USING (id) GROUP BY component
"""

FOLLOW_INFLUENCE_REACH = f"""
    WITH RECURSIVE reached(influencer, id, hops) USING KEY (influencer, id) AS (
        (SELECT id, id, 0 FROM ({FOLLOW_PAGERANK}) ORDER BY round(pagerank, 9) DESC, 1 LIMIT 5)
        UNION ALL
        (SELECT DISTINCT frontier.influencer, src, frontier.hops + 1
        FROM reached AS frontier JOIN follow_edges ON dst = frontier.id AND src <> ''
        ANTI JOIN recurring.reached AS known
            ON known.influencer = frontier.influencer AND known.id = src)
    )
    SELECT * FROM reached
"""
