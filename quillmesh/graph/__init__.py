"""Graph metrics built on joins and aggregations that tolerate skew from high-degree vertices."""
