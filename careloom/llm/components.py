"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame

from careloom.operators.frames import aggregate
from careloom.operators.joins import lookup_join
from careloom.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by the smallest node in that component.

    `edges` must have two columns of the same orderable type. Edges are undirected and deduplicated; self-loops
    and edges with a null endpoint are dropped. No step increases the edge count or builds adjacency lists. The
    number of steps grows with the logarithm of the component size, and each step's result is materialized.
    """
    valid_edges = edges.toDF("one", "other").filter("one != other")
    edges = materialize(
        valid_edges.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    for step in cycle((_large_star, _small_star)):
        endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, low)")
        node_stats = aggregate(
            endpoints, ["node"], "min(low) AS least", "count(*) AS degree"
        )
        # At convergence the graph is a star forest: a node with a smaller neighbor has no other neighbors.
        unsettled = materialize(
            node_stats.filter("least IS NOT NULL AND degree > 1").select(
                "node", "least"
            )
        )
        if unsettled.isEmpty():
            break
        edges = materialize(step(edges, unsettled).distinct())
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its minimum neighbor."""
    joined = lookup_join(edges, unsettled.toDF("low", "least"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbors to its minimum neighbor."""
    joined = lookup_join(edges, unsettled.toDF("high", "least"), ["high"], "left")
    return joined.selectExpr(
        "IF(least < low, low, high) AS high", "coalesce(least, low) AS low"
    )
