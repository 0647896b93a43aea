"""Compare graph traversals with a reference breadth-first search."""

import random
import shutil
import time
from itertools import pairwise

import pytest

from careloom.model import vocabulary as lookups
from careloom.operators import graphs, reachability
from careloom.plans import listings, vocabulary
from careloom.runtime import materialize
from careloom.sources.inputs import Inputs
from careloom.statements import StatementRegistry
from tests.support import assert_equals_sql, to_multiset, make_df


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    """Build a random graph with cycles, a self-loop and a duplicate edge, plus a separate long chain."""
    rng = random.Random(2)
    random_edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)]
    return [
        *random_edges,
        random_edges[0],
        (7, 7),
        *((node, node + 1) for node in range(100, 117)),
    ]


def reference_distances(edges, seed):
    distances, frontier = {seed: 0}, {seed}
    while frontier:
        level = distances[next(iter(frontier))] + 1
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        distances |= dict.fromkeys(frontier, level)
    return distances


def test_transitive_closure_returns_unique_pairs_with_shortest_distance(spark, edges):
    expected = [
        (source, target, distance)
        for source in {source for source, _ in edges}
        for target, distance in reference_distances(edges, source).items()
        if distance
    ]
    assert to_multiset(
        graphs.transitive_closure(make_df(spark, "source:bigint target:bigint", edges))
    ) == to_multiset(expected)


def test_reachable_from_matches_bfs_for_each_seed(spark, edges):
    seeds = [3, 7, 7, 100, 999]
    edges_df = make_df(spark, "source:bigint target:bigint", edges)
    actual = graphs.reachable_from(make_df(spark, "seed:bigint", zip(seeds)), edges_df)
    assert to_multiset(actual) == to_multiset(
        (seed, node) for seed in set(seeds) for node in reference_distances(edges, seed)
    )


def test_reachable_from_avoids_path_explosion(spark):
    layers = [[0], *(range(40 * layer, 40 * layer + 40) for layer in range(1, 13))]
    dense_edges = [
        (source, target)
        for sources, targets in pairwise(layers)
        for source in sources
        for target in targets
    ]
    start_time = time.monotonic()
    reachable = graphs.reachable_from(
        make_df(spark, "seed:bigint", [(0,)]),
        make_df(spark, "source:bigint target:bigint", dense_edges),
    )
    assert to_multiset(reachable) == to_multiset(
        (0, node) for layer in layers for node in layer
    )
    # There are 40 ** 12 paths; enumerating even the five-hop paths from one layer would take an hour.
    assert time.monotonic() - start_time < 120


def test_interval_label_reachability_matches_bfs(spark, edges, monkeypatch):
    monkeypatch.setattr(reachability, "_POSITIONS_PER_ROW", 4)
    tree = [(200 + node // 3, 201 + node) for node in range(40)]
    edges_df = make_df(
        spark, "source:bigint target:bigint", [*edges, *tree, (None, 3), (3, None)]
    )
    labels = materialize(reachability.build_interval_labels(edges_df))
    seeds = [*range(45), *range(100, 118), *range(200, 241), 7, None]
    reachable = reachability.reachable_by_labels(
        make_df(spark, "seed:bigint", zip(seeds)), labels
    )
    assert to_multiset(reachable) == to_multiset(
        (seed, node)
        for seed in seeds[:-2]
        for node in reference_distances(edges + tree, seed)
    )
    # One interval per node is enough when no node has multiple parents.
    assert labels.filter("node >= 100").count() == 18 + 41


def test_hierarchy_index_avoids_traversal_unless_stale(
    spark, rough, tmp_path, monkeypatch
):
    for name in ("concept", "concept_relationship"):
        shutil.copy(f"{rough}/{name}.parquet", tmp_path)
    vocabulary.index_hierarchy(spark, str(tmp_path), target=str(tmp_path))
    with monkeypatch.context() as patch:
        patch.delattr(lookups, "reachable_from")
        for job in (listings.check_gender, vocabulary.ingredient_rollup):
            assert assert_equals_sql(
                job(spark, rough, vocabulary=str(tmp_path)),
                StatementRegistry()[job.__name__],
                rough,
            )

    changed_relationships = make_df(
        spark,
        "concept_id_1 concept_id_2 relationship_id:string invalid_reason",
        [(2, 1, "Is a", None)],
    )
    index = Inputs(spark, str(tmp_path))["hierarchy_index"]
    with pytest.warns(UserWarning, match="other links"):
        assert to_multiset(
            lookups.get_descendants(
                make_df(spark, "concept_id", [(1,)]), changed_relationships, index
            )
        ) == to_multiset([(1, 1), (1, 2)])


def test_follow_chains_classifies_complete_broken_and_cyclic_chains(spark):
    long_chain = {0: None} | {node: node - 1 for node in range(1, 250)}
    links = long_chain | {
        300: 999,
        301: 300,
        400: 400,
        500: 501,
        501: 502,
        502: 500,
        503: 502,
    }
    expected = [(node, "complete", 0, node) for node in long_chain]
    expected += [(300, "broken", 300, 0), (301, "broken", 300, 1)]
    expected += [(node, "loop", None, None) for node in (400, 500, 501, 502, 503)]
    assert to_multiset(
        graphs.follow_chains(make_df(spark, "node:bigint link:bigint", links.items()))
    ) == to_multiset(expected)
