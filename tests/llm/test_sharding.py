"""Test the distributed k-d tree against a sort-based reference and verify shard invariants."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from careloom.llm import jobs
from careloom.llm.kd_tree import MAX_KEY, build_tree
from careloom.llm.sharding import write_shards
from careloom.runtime import materialize
from tests.llm.texts import NO_BROADCASTS, read_sample_rows
from tests.support import to_multiset, day, make_df, sample_data_path, settings


def leaves_by_sorting(points: list[tuple], leaf_ids: range) -> list[tuple]:
    """Return each (position, family, member, weight) tuple with its leaf ID appended."""
    if len(leaf_ids) == 1 or not points:
        return [(*point, leaf_ids.start) for point in points]
    widths = [
        max(coords) - min(coords) for coords in zip(*(point[0] for point in points))
    ]
    axis = widths.index(max(widths))
    num_left = (len(leaf_ids) + 1) // 2
    sorted_points = sorted(points, key=lambda point: (point[0][axis], *point[1:3]))
    cumulative_weights = list(
        accumulate((point[3] for point in sorted_points), initial=0)
    )
    target_weight = cumulative_weights[-1] * num_left // len(leaf_ids)
    split_index = min(
        range(len(cumulative_weights)),
        key=lambda i: (abs(cumulative_weights[i] - target_weight), -i),
    )
    return leaves_by_sorting(
        sorted_points[:split_index], leaf_ids[:num_left]
    ) + leaves_by_sorting(sorted_points[split_index:], leaf_ids[num_left:])


def count_leaf_sizes(rows: list) -> Counter:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += len((row.text or "").encode()) + 1
    return shard_sizes


def assert_slots_are_contiguous(rows: list) -> None:
    row_counts = Counter(row.shard for row in rows)
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (shard, slot) for shard, count in row_counts.items() for slot in range(count)
    )


@pytest.mark.parametrize("leaves", [1, 5, 8])
def test_kd_tree_matches_sort_based_reference(spark, leaves):
    rng = random.Random(leaves)
    points = [
        (
            (
                rng.choice([0, 0, 0, 1 << 29, 1 << 30]),
                int(rng.paretovariate(1) * 1e6) % (1 << 30),
                7,
            ),
            rng.choice([5, rng.randrange(MAX_KEY)]),
            member,
            rng.randint(1, 99),
        )
        for member in range(3000)
    ]
    points_df = materialize(
        make_df(
            spark,
            "position:array<bigint> family:bigint member:bigint weight:bigint",
            points,
        )
    )
    assignments = points_df.select(
        "*", build_tree(points_df, 3, leaves).leaf()
    ).collect()
    assert to_multiset((tuple(row[0]), *row[1:]) for row in assignments) == to_multiset(
        leaves_by_sorting(points, range(leaves))
    )


def test_writes_all_sample_documents_to_balanced_shards(spark, tmp_path):
    assignments_df = jobs.shard_documents(
        spark, sample_data_path("sf0.01"), target=str(tmp_path)
    )
    assert [dtype for _, dtype in assignments_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = assignments_df.collect()
    text_by_id = dict(read_sample_rows("documents", "doc_id", "text"))
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in text_by_id.items()
    )
    assert_slots_are_contiguous(rows)
    shard_sizes = Counter()
    rows_by_text = defaultdict(list)
    max_doc_size = max(row.size for row in rows)
    for row in rows:
        shard_sizes[row.shard] += row.size
        rows_by_text[text_by_id[row.doc_id]].append(row)
    assert sorted(shard_sizes) == list(range(16))
    assert all(
        abs(size - shard_sizes.total() / 16) <= max_doc_size
        for size in shard_sizes.values()
    )
    small_duplicate_groups = [
        group
        for group in rows_by_text.values()
        if len(group) > 1 and sum(row.size for row in group) <= max_doc_size
    ]
    assert len(small_duplicate_groups) > 10 and all(
        len({row.shard for row in group}) == 1 for group in small_duplicate_groups
    )

    slots_per_file = [
        pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        for path in tmp_path.glob("documents/*/*.parquet")
    ]
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots)))
        for slots in slots_per_file
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    assert to_multiset(manifest_df.select("first_slot", "n_rows")) == to_multiset(
        (slots[0], len(slots)) for slots in slots_per_file
    )


def test_splits_skewed_source_and_large_duplicate_group(spark, tmp_path):
    docs_df = spark.range(6000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, repeat('z', 32), md5(string(id))) AS text",
        "IF(id % 2 = 0, 'hot', string(id % 7)) AS source",
    )
    with settings(spark, NO_BROADCASTS):
        rows = write_shards(
            docs_df,
            str(tmp_path / "a"),
            ["source"],
            target_bytes=33 * 750,
            file_bytes=9000,
        ).collect()
    assert count_leaf_sizes(rows) == dict.fromkeys(range(8), 33 * 750)
    assert len({row.shard for row in rows if row.text.startswith("z")}) <= 4
    assert len(list(tmp_path.glob("a/documents/*/*.parquet"))) == 8 * 3
    assert to_multiset(
        write_shards(docs_df.repartition(3), str(tmp_path / "b"), ["source"], shards=8)
    ) == to_multiset(rows)


def test_shards_cover_contiguous_metadata_ranges(spark, tmp_path):
    cells = [(row, column) for row in range(8) for column in range(8)]
    rows = [
        (doc_id, f"{doc_id:02d}", day(row), column * 1e300)
        for doc_id, (row, column) in enumerate(cells)
    ]
    docs_df = make_df(spark, "doc_id text seen_date score:double", rows)
    sharded_df = write_shards(docs_df, str(tmp_path), ["seen_date", "score"], shards=4)
    assert to_multiset(sharded_df.select("doc_id", "shard")) == to_multiset(
        (doc_id, row // 4 * 2 + column // 4)
        for doc_id, (row, column) in enumerate(cells)
    )


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None, None, None),
        (None, "", "en", float("nan")),
        *[(1, "twice", "en", 1.0)] * 2,
        (2, "é" * 500_000, "fr", float("inf")),
        (3, "last", None, -1.7e308),
        (4, "very last", "de", 1.7e308),
    ]
    docs_df = make_df(spark, "doc_id text lang score:double", rows)
    name_collision_df = docs_df.selectExpr(
        "*",
        "'old' AS Shard",
        "'old' AS slot",
        "1 AS weight",
        "2 AS `a.b`",
        "3 AS document",
    )
    sharded_df = write_shards(
        name_collision_df, str(tmp_path / "odd"), ["lang", "score", "weight"], shards=16
    )
    assert sharded_df.columns == [
        *docs_df.columns,
        "weight",
        "a.b",
        "document",
        "slot",
        "shard",
    ]
    sharded_rows = sharded_df.collect()
    assert to_multiset((*row[:3], *row[4:7]) for row in sharded_rows) == to_multiset(
        (*row[:3], 1, 2, 3) for row in rows
    )
    assert_slots_are_contiguous(sharded_rows)
    assert {row.shard for row in sharded_rows} < set(range(16))
    assert write_shards(
        docs_df.limit(0), str(tmp_path / "empty"), ["lang"], shards=4
    ).isEmpty()
    with pytest.raises(ValueError, match="leaves"):
        write_shards(docs_df, str(tmp_path / "none"), ["lang"], shards=0)
