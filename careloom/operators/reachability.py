"""Interval labeling for graph reachability queries (Agrawal, Borgida and Jagadish, 1989).

Cycles are condensed, each node keeps only the parent with the most ancestors, and the resulting forest is
numbered depth first. A node's reachable set is then a few intervals of those positions: one for its own subtree,
and more only where a descendant has several parents. Edges have the columns `source` and `target`.
"""

from pyspark.sql import DataFrame

from careloom.operators.frames import aggregate
from careloom.operators.graphs import transitive_closure
from careloom.operators.joins import lookup_join
from careloom.operators.numbering import assign_ids
from careloom.runtime import materialize

_POSITIONS_PER_ROW = 10_000


def build_interval_labels(edges_df: DataFrame) -> DataFrame:
    """Return one row per `node` and reachable interval [`low`, `high`], with the node's own `position`.

    Every node reaches itself. Its intervals are disjoint and non-adjacent. Edges with a null endpoint are ignored.
    """
    edges_df = materialize(edges_df.select("source", "target").dropna().distinct())
    self_loops_df = (
        edges_df.selectExpr("explode(array(source, target)) AS source")
        .distinct()
        .selectExpr("*", "source AS target")
    )
    closure_df = (
        transitive_closure(edges_df).drop("distance").union(materialize(self_loops_df))
    )
    positions_df = _assign_dfs_positions(edges_df, closure_df)
    reachable_df = closure_df.join(positions_df.toDF("target", "position"), "target")
    # The +1 and -1 deltas of consecutive positions cancel out, leaving only the interval boundaries.
    deltas_df = reachable_df.selectExpr(
        "source AS node", "stack(2, position, 1, position + 1, -1) AS (low, step)"
    )
    boundaries_df = aggregate(deltas_df, ["node", "low"], "sum(step) AS step").filter(
        "step != 0"
    )
    intervals_df = boundaries_df.selectExpr(
        "*", "lead(low) OVER (PARTITION BY node ORDER BY low) - 1 AS high"
    )
    return positions_df.join(intervals_df.filter("step = 1"), "node").select(
        "node", "position", "low", "high"
    )


def reachable_by_labels(seeds_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each `seed` with every reachable `node`, including itself, using two joins regardless of depth."""
    seeds_df = seeds_df.select("seed").dropna().distinct()
    chunks_df = (
        labels_df.withColumnRenamed("node", "seed")
        .join(seeds_df, "seed", "left_semi")
        .selectExpr(
            "seed", "high", f"explode(sequence(low, high, {_POSITIONS_PER_ROW})) AS low"
        )
    )
    positions_df = chunks_df.selectExpr(
        "seed", f"explode(sequence(low, least(high, low + {_POSITIONS_PER_ROW - 1})))"
    )
    nodes_df = labels_df.filter("position BETWEEN low AND high").select(
        "position", "node"
    )
    descendants_df = (
        positions_df.toDF("seed", "position")
        .join(nodes_df, "position")
        .filter("node != seed")
    )
    return seeds_df.selectExpr("seed", "seed AS node").union(
        descendants_df.select("seed", "node")
    )


def _assign_dfs_positions(edges_df: DataFrame, closure_df: DataFrame) -> DataFrame:
    """Return each `node` with its depth-first `position`.

    A strongly connected component is represented by its smallest node, and its nodes get consecutive positions.
    """
    pairs_df = aggregate(
        closure_df,
        ["least(source, target) AS low", "greatest(source, target) AS node"],
        "count(*) AS ways",
    )
    components_df = aggregate(
        pairs_df.filter("ways = 2 OR low = node"), ["node"], "min(low) AS leader"
    )
    nodes_df = materialize(
        components_df.join(
            aggregate(closure_df, ["target AS node"], "count(*) AS ancestors"), "node"
        )
    )
    component_edges_df = lookup_join(
        edges_df, nodes_df.toDF("source", "parent", "ancestors"), ["source"]
    )
    component_edges_df = component_edges_df.join(
        nodes_df.selectExpr("node AS target", "leader"), "target"
    ).filter("parent != leader")
    parent_edges_df = aggregate(
        component_edges_df,
        ["leader AS source"],
        "max(struct(ancestors, parent)).parent AS target",
    )
    path_expr = (
        "sort_array(collect_list(struct(distance, target)), FALSE).target AS path"
    )
    paths_df = aggregate(
        transitive_closure(parent_edges_df), ["source AS leader"], path_expr
    )
    node_paths_df = nodes_df.join(paths_df, "leader", "left").selectExpr(
        "node", "array_append(nvl(path, array()), leader) AS path"
    )
    return assign_ids(node_paths_df, ["path", "node"], "position").select(
        "node", "position"
    )
