"""Traverse directed graphs of any depth. Cycles are handled safely, and every iteration is materialized.

Edges are DataFrames with the columns `source` and `target`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careloom.operators.frames import aggregate, union_all
from careloom.operators.joins import lookup_join
from careloom.runtime import materialize, run_concurrently

# Hops between materializations. Higher values mean fewer writes but more joins per iteration.
_HOPS_PER_PASS, _WALKED_PER_PASS = 5, 12


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes connected by a path, with the shortest-path `distance`.

    Each iteration extends only the longest known paths with any known path, doubling the maximum distance covered.
    """
    paths = materialize(
        edges.filter("source != target")
        .selectExpr("source", "target", "1 AS distance")
        .distinct()
    )
    max_distance = 1
    while not (longest_paths := paths.filter(f"distance = {max_distance}")).isEmpty():
        extended_paths = (
            longest_paths.selectExpr("source", "target AS via")
            .join(paths.withColumnRenamed("source", "via"), "via")
            .filter("source != target")
            .selectExpr("source", "target", f"distance + {max_distance} AS distance")
        )
        paths = materialize(
            aggregate(
                paths.union(extended_paths),
                ["source", "target"],
                "min(distance) AS distance",
            )
        )
        max_distance *= 2
    return paths


def reachable_from(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from each `seed`, including the seed itself.

    Only the subgraph reachable from the seeds is traversed, which is far cheaper than a large graph's closure.
    Nodes are deduplicated every second hop, so the cost doesn't grow with the number of paths.
    """
    edges, reachable = run_concurrently(
        lambda: materialize(edges.select("source", "target").dropna()),
        lambda: materialize(
            seeds.selectExpr("seed", "seed AS node", "TRUE AS is_open")
            .dropna()
            .distinct()
        ),
    )
    # `is_open` marks the frontier. Already expanded nodes stay in the same DataFrame to keep the query plan linear.
    while not reachable.filter("is_open").isEmpty():
        for hop in range(1, _WALKED_PER_PASS + 1):
            expanded = reachable.join(edges, expr("node = source AND is_open"), "left")
            reachable = expanded.selectExpr(
                "seed", "stack(2, node, FALSE, target, TRUE) AS (node, is_open)"
            ).dropna()
            if hop % 2 == 0:
                reachable = aggregate(
                    reachable, ["seed", "node"], "bool_and(is_open) AS is_open"
                )
        reachable = materialize(reachable)
    return reachable.drop("is_open")


def follow_chains(links: DataFrame) -> DataFrame:
    """Follow the single `link` from each `node` to the end of its chain. Nodes must be unique and non-null.

    `outcome` is "complete" if the chain ends at a node with no link, "broken" if it links to a missing node, and
    "loop" if it enters a cycle. `last_node` is the terminal node and `depth` the number of links followed; both
    are null for loops. Pointer jumping reuses earlier results, so this takes O(log(depth)) iterations.
    """
    links = materialize(links)
    nodes = links.selectExpr("node AS link", "TRUE AS _goes_on")
    chains = materialize(
        lookup_join(links, nodes, ["link"], "left").selectExpr(
            "node",
            "CASE WHEN link IS NULL THEN 'complete' WHEN _goes_on IS NULL THEN 'broken' END AS outcome",
            "IF(_goes_on, link, node) AS last_node",
            "IF(_goes_on, 1L, 0L) AS depth",
        )
    )
    resolved: list[DataFrame] = []
    while True:
        resolved.append(chains.filter("outcome IS NOT NULL"))
        newly_resolved_count, unresolved_count = aggregate(
            chains, [], "count(outcome)", "count_if(outcome IS NULL)"
        ).first()
        chains = chains.filter("outcome IS NULL")
        # Every iteration resolves at least one chain, unless all remaining chains enter cycles.
        if not newly_resolved_count or not unresolved_count:
            break
        jump_table = union_all([*resolved, chains]).selectExpr(
            "node AS last_node", "struct(*) AS ahead"
        )
        # Many chains can share a `last_node`. Compute the jump once per distinct node, then join it back.
        jumps = chains.selectExpr(
            "last_node AS start", "last_node", "0L AS depth"
        ).distinct()
        for _ in range(_HOPS_PER_PASS):
            jumps = jumps.join(jump_table, "last_node").selectExpr(
                "start",
                "ahead.outcome",
                "ahead.last_node",
                "depth + ahead.depth AS depth",
            )
        current_positions = chains.selectExpr(
            "node", "last_node AS start", "depth AS so_far"
        )
        joined = lookup_join(current_positions, jumps, ["start"])
        chains = materialize(
            joined.selectExpr("node", "outcome", "last_node", "so_far + depth AS depth")
        )
    return union_all(
        [
            *resolved,
            chains.selectExpr(
                "node", "'loop' AS outcome", "NULL AS last_node", "NULL AS depth"
            ),
        ]
    )
