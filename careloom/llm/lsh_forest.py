"""Find near-duplicate candidates with an LSH forest of MinHash prefix tries (Bawa, Condie and Ganesan, 2005).

A signature gives a text one label per tree. Each tree is represented by its sorted labels: adjacent labels share
the longest prefixes, and more distant ones share shorter prefixes. The search expands from each text until it
reaches the prefix length required for the target recall, or until all texts in the subtree are connected.
Only the subtrees that the search reaches are built, each in the task it is assigned to.

Prefix length adapts to skew. A hot subtree, such as one caused by a template that many texts share, isn't searched
exhaustively and doesn't count towards recall. Its texts use shorter prefixes in the other trees instead, and
only those still below the target recall are compared with the whole hot subtree.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from careloom.functions.sql import literal
from careloom.llm.arrays import (
    byte_view,
    binary_from_offsets,
    mix64,
    lengths_to_offsets,
    find_run_boundaries,
    union_sets,
)
from careloom.llm.components import connected_components
from careloom.llm.sieve import split_by_bloom_filter
from careloom.llm.tiles import map_blocks, map_tiles
from careloom.llm.words import tokenize_on_whitespace
from careloom.operators.frames import aggregate
from careloom.operators.joins import lookup_join
from careloom.runtime import materialize

# Probability that a pair at the threshold is rejected for having too few matching symbols.
_PREFILTER_MISS_RATE = 1e-9
# Approximate limit on comparisons per text in one subtree, unless the target recall can't be met otherwise.
_HOT_SUBTREE_SIZE = 64
_LEAF_COLUMNS = ("group", "doc_id", "tree")
_LINKS_SCHEMA = "doc_id bigint, root bigint"


@dataclass(frozen=True)
class LshForest:
    """Similarity and index settings. A pair at exactly `threshold` is found with probability `recall`.

    Recall is higher for more similar pairs. Signatures don't depend on `threshold` or `recall`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    height: int = 8

    @property
    def symbols(self) -> int:
        """The number of MinHash values in a signature."""
        return self.trees * self.height

    def shortest_prefixes(self) -> list[int]:
        """Return each tree's prefix length, shortening the prefixes round-robin by one symbol until `recall` is met."""
        depths = [self.height] * self.trees
        while (
            1
            - math.prod(1 - self.threshold**depth for depth in depths)
            - _PREFILTER_MISS_RATE
            < self.recall
        ):
            if max(depths) == 1:
                raise ValueError(
                    f"{self.trees} trees can't reach a recall of {self.recall} at this threshold."
                )
            depths[depths.index(max(depths))] -= 1
        return depths

    def gains(self, shorten_by: int = 0) -> list[float]:
        """Return each tree's negative log miss probability, in nats, with prefixes `shorten_by` symbols shorter."""
        match_probs = (
            self.threshold ** max(depth - shorten_by, 1)
            for depth in self.shortest_prefixes()
        )
        return [-math.log(max(1 - prob, _PREFILTER_MISS_RATE)) for prob in match_probs]

    def least_agreement(self) -> int:
        """Return the number of matching symbols that a pair at the threshold is almost certain to reach."""
        n, p = self.symbols, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(
            cumulative_prob <= _PREFILTER_MISS_RATE
            for cumulative_prob in accumulate(binomial_pmf)
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute signatures: one byte of every MinHash value, then a second byte of each. Empty for texts without words."""
        words = tokenize_on_whitespace(pc.utf8_lower(texts))
        text_indices, columns = words.shingles(words.hashes(), self.shingle_words)
        shingles = sum(
            column * factor
            for column, factor in zip(
                columns, mix64(np.arange(1, len(columns) + 1)) | 1
            )
        )
        shingles = (mix64(shingles) >> 32).astype(np.uint32) | 1
        text_starts = find_run_boundaries(text_indices)[:-1]
        minhashes = np.empty((self.symbols, len(text_starts)), np.uint32)
        permuted = np.empty_like(shingles)
        for row, factor in zip(
            minhashes, mix64(~np.arange(self.symbols)).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(shingles, factor, out=permuted), text_starts, out=row
            )
        symbols = mix64(minhashes.T)
        signatures = np.hstack(
            [symbols.astype(np.uint8), (symbols >> 8).astype(np.uint8)]
        )
        return binary_from_offsets(
            signatures.ravel(),
            lengths_to_offsets(2 * self.symbols * (words.counts > 0)),
        ).cast(pa.binary())


def find_candidate_components(
    signatures: DataFrame, forest: LshForest, block_size: int
) -> DataFrame:
    """Find the connected components of candidate pairs among materialized signatures, with `doc_id`s as nodes.

    Two texts are candidates if they share a prefix in some tree and have enough matching symbols overall. Tasks
    return spanning links, not pairs. A hot subtree is first searched block by block. As the blocks differ between
    trees, that alone connects a large group of near duplicates. Texts outside its largest component then use shorter
    prefixes in other trees. Only those still short of recall are compared with the whole subtree, `block_size` at a time.
    """
    max_subtree_size = min(block_size, _HOT_SUBTREE_SIZE)
    leaves = _leaves(signatures, forest)
    sketches = signatures.selectExpr(
        "doc_id", f"substr(signature, 1, {forest.symbols}) AS sketch"
    )
    link_neighbours = partial(
        _link_sorted_neighbours, forest=forest, least_agreement=forest.least_agreement()
    )
    subtrees = materialize(
        aggregate(leaves, ["group"], "count(*) AS size").filter("size > 1")
    )
    block_expr = (
        f"pmod(xxhash64(doc_id, tree), ceil(size / {max_subtree_size})) AS block"
    )
    members = (
        _join_subtrees(leaves, subtrees)
        .join(sketches, "doc_id")
        .selectExpr(*_LEAF_COLUMNS, block_expr, "sketch")
    )
    components = connected_components(
        map_blocks(members, link_neighbours, _LINKS_SCHEMA)
    )
    hot_subtrees = subtrees.filter(f"size > {max_subtree_size}").select("group")
    if hot_subtrees.isEmpty():
        return components

    components = materialize(components)
    members = _mark_largest_component(
        _join_subtrees(leaves, materialize(hot_subtrees)), components
    )
    parent_leaves, below_recall = _shorten_prefixes(
        members, signatures, forest, max_subtree_size
    )
    members = members.join(below_recall, "doc_id", "left").selectExpr(
        *_LEAF_COLUMNS, "settled OR debt IS NULL AS settled"
    )
    tile_input = _with_blocks(
        materialize(members.union(parent_leaves.selectExpr(*_LEAF_COLUMNS, "FALSE"))),
        block_size,
    )
    new_links = _cross_component_links(
        components,
        materialize(
            map_tiles(
                tile_input.join(sketches, "doc_id"), link_neighbours, _LINKS_SCHEMA
            )
        ),
    )
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.union(new_links))
    )


def _leaves(signatures: DataFrame, forest: LshForest, shorten_by: int = 0) -> DataFrame:
    """Return one row per text and `tree`, with the prefix hash that identifies its subtree as `group`."""
    group_exprs = []
    for tree, depth in enumerate(forest.shortest_prefixes()):
        starts = (offset + tree * forest.height + 1 for offset in (0, forest.symbols))
        prefix_exprs = (
            f"substr(signature, {start}, {max(depth - shorten_by, 1)})"
            for start in starts
        )
        group_exprs.append(f"xxhash64({tree}, {', '.join(prefix_exprs)})")
    return signatures.selectExpr(
        "doc_id", f"posexplode(array({', '.join(group_exprs)})) AS (tree, group)"
    )


def _shorten_prefixes(
    members: DataFrame, signatures: DataFrame, forest: LshForest, max_subtree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the leaves of non-hot parent subtrees of members not yet `settled`, and the texts still short of recall.

    A text's `debt` is the gain lost to its hot subtrees, minus the extra gain from its shorter prefixes. Bloom
    filter false positives add a few other texts and whole subtrees, which only widens the search.
    """
    base_gain, shortened_gain = (
        f"array({', '.join(map(literal, forest.gains(shorten_by)))})[tree]"
        for shorten_by in (0, 1)
    )
    lost_gains = aggregate(
        members, ["doc_id"], f"sum({base_gain}) AS debt", "bool_and(settled) AS is_done"
    )
    pending = materialize(lost_gains.filter("NOT is_done").select("doc_id", "debt"))
    pending_leaves = materialize(
        _leaves(split_by_bloom_filter(signatures, pending)[0], forest, 1)
    )
    candidate_leaves = materialize(
        split_by_bloom_filter(_leaves(signatures, forest, 1), pending_leaves, "group")[
            0
        ]
    )
    small_subtrees = materialize(
        aggregate(candidate_leaves, ["group"], "count(*) AS size").filter(
            f"size <= {max_subtree_size}"
        )
    )
    parent_leaves = materialize(
        lookup_join(candidate_leaves, small_subtrees, ["group"])
    )
    gain_deficits = pending.union(
        parent_leaves.selectExpr("doc_id", f"{base_gain} - {shortened_gain}")
    )
    return parent_leaves.filter("size > 1"), aggregate(
        gain_deficits, ["doc_id"], "sum(debt) AS debt"
    ).filter("debt > 0")


def _cross_component_links(components: DataFrame, links: DataFrame) -> DataFrame:
    """Map the endpoints of materialized links to their components, and drop links within a single component."""
    for endpoint in links.columns:
        joined = links.join(components.toDF(endpoint, "component"), endpoint, "left")
        links = joined.withColumn(endpoint, coalesce("component", endpoint)).drop(
            "component"
        )
    return materialize(links.filter("doc_id != root"))


def _join_subtrees(leaves: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Join leaves to materialized subtrees on `group`, prefiltering with a Bloom filter."""
    return lookup_join(
        split_by_bloom_filter(leaves, subtrees, "group")[0], subtrees, ["group"]
    )


def _mark_largest_component(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Flag the leaves of each subtree's largest component as `settled`."""
    labelled = leaves.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = materialize(
        labelled.selectExpr(*_LEAF_COLUMNS, "coalesce(component, doc_id) AS component")
    )
    sizes = aggregate(labelled, ["group", "component"], "count(*) AS size")
    largest = materialize(
        aggregate(sizes, ["group"], "max(struct(size, component)).component AS largest")
    )
    return materialize(
        lookup_join(labelled, largest, ["group"]).selectExpr(
            *_LEAF_COLUMNS, "component = largest AS settled"
        )
    )


def _with_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Add the block counts that `map_tiles` needs, dropping subtrees whose members are all `settled`."""
    conditions = {"settled_blocks": "settled", "open_blocks": "NOT settled"}
    count_exprs = (
        f"ceil(count_if({condition}) / {block_size}) AS {name}"
        for name, condition in conditions.items()
    )
    return lookup_join(
        members,
        materialize(
            aggregate(members, ["group"], *count_exprs).filter("open_blocks > 0")
        ),
        ["group"],
    )


def _link_sorted_neighbours(
    tiles: pa.Table, bounds: np.ndarray, forest: LshForest, least_agreement: int
) -> pa.RecordBatch:
    """Sort each subtree by label and compare texts at increasing distances, skipping pairs already connected."""
    sketches = byte_view(tiles["sketch"])[0].reshape(
        len(tiles), forest.trees, forest.height
    )
    subtree_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    labels = sketches[np.arange(len(tiles)), tiles["tree"].to_numpy()]
    order = np.lexsort([*labels.T[::-1], subtree_ids])
    sketches = sketches[order].reshape(len(tiles), -1)
    doc_ids = tiles["doc_id"].to_numpy()[order]

    roots = active = np.arange(len(tiles))
    distance = 1
    while len(active := active[active + distance < bounds[subtree_ids[active] + 1]]):
        unconnected = active[roots[active] != roots[active + distance]]
        agreement = (sketches[unconnected] == sketches[unconnected + distance]).sum(
            axis=1, dtype=np.uint16
        )
        if len(matches := unconnected[agreement >= least_agreement]):
            roots = union_sets(roots, matches, matches + distance)
            has_multiple_components = (
                np.maximum.reduceat(roots, bounds[:-1]) > bounds[:-1]
            )
            active = active[has_multiple_components[subtree_ids[active]]]
        distance += 1
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, roots, doc_ids)
    is_non_root = min_doc_ids[roots] != doc_ids
    return pa.record_batch(
        {"doc_id": doc_ids[is_non_root], "root": min_doc_ids[roots[is_non_root]]}
    )
