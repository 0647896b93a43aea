"""Test the similarity join and connected components against brute-force pairwise comparison."""

import math
import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from careloom.llm import jaccard, jobs, lsh_forest, near_duplicates
from careloom.llm.components import connected_components
from careloom.llm.lsh_forest import LshForest
from careloom.llm.near_duplicates import drop_near_duplicates, similarity_classes
from careloom.llm.sieve import split_by_bloom_filter
from careloom.llm.tiles import map_blocks, map_tiles
from tests.llm.texts import (
    NO_BROADCASTS,
    make_documents_df,
    random_words,
    read_sample_rows,
)
from tests.support import to_multiset, make_df, sample_data_path, settings


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    pairs = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if threshold * max(len(left), len(right)) <= min(len(left), len(right)) + 1
        and (overlap := len(left & right))
        and overlap / (len(left) + len(right) - overlap) >= threshold
    ]
    classes = reference_connected_components(shingles, pairs)
    return [
        (doc_id, classes[doc_id], sum(doc_id in pair for pair in pairs))
        for doc_id in shingles
    ]


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_job_matches_brute_force_on_sample_data(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"))
    assert to_multiset(
        jobs.classify_near_duplicates(spark, sample_data_path("sf0.01"))
    ) == to_multiset(expected)


def test_threshold_boundary_transitive_links_and_edge_case_rows(spark):
    words = random_words(1, 200)
    long_doc_words = random_words(2, 120_000)
    rows = [
        (1, " ".join(words[:104])),
        (2, "\n".join(words[:84]).upper()),
        (3, " ".join(words[:83])),
        (4, " ".join(words[:66])),
        (5, "two words"),
        (6, " Two  words "),
        (7, "two words more"),
        (8, None),
        (9, ""),
        (10, ""),
        (11, " ".join(long_doc_words)),
        (-12, " ".join(long_doc_words[5000:])),
    ]
    expected = brute_force(rows)
    assert expected[:4] == [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 4, 0)]
    docs = make_documents_df(spark, [*rows, rows[0], (None, "two words")]).selectExpr(
        "*", "'mine' AS class_id", "0 AS digest"
    )
    assert to_multiset(similarity_classes(docs)) == to_multiset(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "class_id")) == to_multiset(
        (doc_id, "mine") for doc_id in (1, 4, 5, 7, 8, 9, 10, -12, None)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_large_group_preserves_all_links_across_tiles(spark, threshold):
    rng = random.Random(3)
    words = random_words(3, 150)
    texts = [apply_random_edits(words, rng.randrange(7), rng) for _ in range(200)]
    rows = list(
        enumerate(
            texts
            + texts[:30]
            + [" ".join(words[:70] + random_words(seed, 60)) for seed in range(10, 60)]
        )
    )
    with settings(spark, NO_BROADCASTS):
        result = similarity_classes(
            make_documents_df(spark, rows),
            LshForest(threshold=threshold),
            block_size=32,
        )
    assert to_multiset(result) == to_multiset(brute_force(rows, threshold))


def test_classes_without_link_counts_match_brute_force_on_sparse_group(spark):
    rng = random.Random(5)
    words = random_words(5, 150)
    rows = list(
        enumerate(
            apply_random_edits(words, rng.randrange(1, 6), rng) for _ in range(200)
        )
    )
    result = similarity_classes(
        make_documents_df(spark, rows), count_links=False, block_size=16
    )
    assert to_multiset(result) == to_multiset(row[:2] for row in brute_force(rows))


def test_dense_group_links_are_counted_without_tiling(spark, monkeypatch):
    tiled_row_counts = []

    def map_tiles_spy(members, *args):
        tiled_row_counts.append(members.filter("open_blocks > 0").count())
        return map_tiles(members, *args)

    for module in (lsh_forest, near_duplicates):
        monkeypatch.setattr(module, "map_tiles", map_tiles_spy)
    rng = random.Random(6)
    words = random_words(6, 150)
    texts = [apply_random_edits(words, 1, rng) for _ in range(2000)]
    result = similarity_classes(
        make_documents_df(spark, enumerate(texts + texts[:100])), block_size=64
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, 0, 2099) for doc_id in range(2100)
    )
    assert tiled_row_counts == [0, 0]


def test_shared_template_scales_linearly_and_preserves_all_links(spark, monkeypatch):
    template, pair_counts = random_words(8, 60), []

    def make_spy(func, keys):
        def spy(members, *args):
            pair_counts[-1] += sum(
                row["count"] ** 2 for row in members.groupBy(*keys).count().collect()
            )
            return func(members, *args)

        return spy

    monkeypatch.setattr(
        lsh_forest, "map_blocks", make_spy(map_blocks, ["group", "block"])
    )
    monkeypatch.setattr(lsh_forest, "map_tiles", make_spy(map_tiles, ["group"]))
    for size in (2000, 16_000):
        texts = [template + random_words(100 + doc_id, 52) for doc_id in range(size)]
        # Each near-duplicate shares 96 of its 108 shingles with its original, which is exactly the Jaccard threshold.
        texts += [
            words[:100] + random_words(100_000 + doc_id, 12)
            for doc_id, words in enumerate(texts[: size // 20])
        ]
        pair_counts.append(0)
        result = similarity_classes(
            make_documents_df(spark, enumerate(map(" ".join, texts)))
        ).filter("n_links > 0")
        assert to_multiset(result) == to_multiset(
            (doc_id + offset, doc_id, 1)
            for doc_id in range(size // 20)
            for offset in (0, size)
        )
    assert pair_counts[1] < 12 * pair_counts[0]


@pytest.mark.parametrize("seats", [1, 2, 3, 7])
def test_settled_texts_are_linked_or_connected_across_tiles(seats):
    rng = random.Random(seats)
    words = random_words(7, 200)
    panel_texts = [apply_random_edits(words, 1, rng) for _ in range(seats)]
    blocks = [
        [apply_random_edits(words, rng.randrange(1, 9), rng) for _ in range(20)]
        for _ in range(3)
    ]
    texts = [text for block in blocks for text in panel_texts + block]
    tiles = pa.table(
        {"in_panel": [text in panel_texts for text in texts], "text": texts}
    )
    offsets = np.arange(4) * (seats + 20)

    def classify_settled(mask_fn) -> list[tuple]:
        return brute_force(
            list(enumerate(set(np.array(texts)[mask_fn(tiles, offsets, LshForest())])))
        )

    core = classify_settled(jaccard.near_the_centre)
    connected = classify_settled(jaccard.connected_to_the_hub)
    assert all(n_links == len(core) - 1 for _, _, n_links in core) and (
        core or seats < 3
    )
    assert {class_id for _, class_id, _ in connected} == {0} and len(connected) > len(
        core
    )


def test_tiles_cover_each_pair_once_unless_both_are_settled(spark):
    def list_pairs(tiles, offsets):
        rows = tiles.to_pylist()
        pairs = [
            {"one": left["doc_id"], "other": right["doc_id"]}
            for start, end in pairwise(offsets)
            for left, right in combinations(rows[start:end], 2)
            if left["block"] != right["block"]
            or left["low_block"] == left["high_block"]
        ]
        return pa.RecordBatch.from_pylist(
            pairs, pa.schema({"one": pa.int64(), "other": pa.int64()})
        )

    members = spark.range(30).selectExpr(
        "0L AS group",
        "2L AS open_blocks",
        "3L AS settled_blocks",
        "id >= 8 AS settled",
        "id AS doc_id",
        "'' AS text",
    )
    result = map_tiles(members, list_pairs, "one bigint, other bigint")
    assert to_multiset(result) == to_multiset(
        pair for pair in combinations(range(30), 2) if pair[0] < 8
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.99999), (0.8, 0.999), (0.5, 0.99)]
)
def test_prefixes_are_longest_that_meet_target_recall(threshold, recall):
    depths = LshForest(threshold=threshold, recall=recall).shortest_prefixes()
    increased_depths = [min(depths) + 1, *sorted(depths)[1:]]
    achieved_recall, reduced_recall = (
        1 - math.prod(1 - threshold**depth for depth in candidate)
        for candidate in (depths, increased_depths)
    )
    assert reduced_recall < recall <= achieved_recall


def test_connected_components_of_paths_stars_and_cycles(spark):
    path = random.Random(4).sample(range(100), 100)
    pairs = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (600, 601),
        (601, 602),
        (602, 600),
    ]
    edges = make_df(
        spark, "one_id other_id", [*pairs, *pairs[:5], (700, 700), (701, None)]
    )
    expected = reference_connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    assert to_multiset(connected_components(edges)) == to_multiset(expected.items())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("int(nullif(id, 7)) AS doc_id")
    filter_ids = df.filter("coalesce(doc_id, 0) % 10 = 0")
    candidates, non_matches = split_by_bloom_filter(df, filter_ids)
    assert filter_ids.subtract(candidates).isEmpty()
    assert (
        candidates.count() + non_matches.count() == 50_000
        and non_matches.count() > 40_000
    )
