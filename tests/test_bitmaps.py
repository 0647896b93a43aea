"""Tests for ID bitmap set differences, compared with results computed in plain Python."""

import random

import pytest
from pyspark.sql import Row

from careloom.operators.bitmaps import (
    count_orphans,
    subtract_ids,
    find_rows_with_missing_ids,
)
from careloom.operators.profiles import profile_keys
from careloom.quality.dataset import Dataset
from careloom.quality.field_measures import repeated_keys
from careloom.runtime import materialize
from tests.support import NO_BROADCASTS, to_multiset, make_df, measured, settings

PARENT_OF = {"a": "p", "b": "p", "c": "q", "d": "nobody"}


@pytest.mark.parametrize("limits", [{}, NO_BROADCASTS])
def test_bitmap_difference_handles_null_negative_and_sparse_ids(spark, limits):
    rng = random.Random(3)
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-130, 130),
        *(rng.randrange(-(2**63), 2**63) for _ in range(50)),
    ]
    children = [
        (label, value)
        for label in PARENT_OF
        for value in (None, *rng.choices(ids, k=500))
    ]
    parents = [
        (label, value) for label in "pq" for value in (None, *rng.choices(ids, k=400))
    ]
    child_df, parent_df = (
        make_df(spark, "label value:bigint", rows) for rows in (children, parents)
    )
    orphans = [
        row
        for row in children
        if row[1] is not None and (PARENT_OF[row[0]], row[1]) not in parents
    ]
    with settings(spark, limits):
        difference_df = materialize(subtract_ids(child_df, parent_df, PARENT_OF))
        assert to_multiset(
            find_rows_with_missing_ids(child_df, difference_df)
        ) == to_multiset(orphans)
        assert to_multiset(
            count_orphans(child_df, parent_df, PARENT_OF)
        ) == to_multiset(
            (
                label,
                501,
                children.count((label, None)),
                sum(row[0] == label for row in orphans),
            )
            for label in PARENT_OF
        )
    distinct_counts = difference_df.selectExpr(
        "sum(distinct_values)", "sum(bit_count(absent))"
    ).first()
    assert distinct_counts == (len(set(children)) - len(PARENT_OF), len(set(orphans)))


@pytest.mark.parametrize("limit", ["10m", "16k"])
def test_bitmaps_reduce_shuffled_rows_for_sequential_ids(spark, tmp_path, limit):
    child_df = materialize(
        spark.range(1_000_000).selectExpr("'a' AS label", "id DIV 2 AS value")
    )
    parent_df = materialize(
        spark.range(500_000)
        .filter("id % 50000 != 7")
        .selectExpr("'p' AS label", "id AS value")
    )
    rows_shuffled = {}
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": limit}
    for count_fn in (profile_keys, count_orphans):
        with settings(spark, broadcast_conf), measured(
            spark, tmp_path / count_fn.__name__
        ) as metrics:
            assert count_fn(child_df, parent_df, {"a": "p"}).first().orphan_rows == 20
        rows_shuffled[count_fn] = metrics.rows_shuffled
    assert rows_shuffled[count_orphans] < rows_shuffled[profile_keys] / 50


def test_counts_duplicate_keys_without_shuffling_every_key(spark, tmp_path):
    extra_ids = [None, None, 7, 7, 16, -1, -1, -16, -17, -(2**63), 2**63 - 1, 2**63 - 1]
    visits_df = spark.range(100_000).union(make_df(spark, "id:bigint", zip(extra_ids)))
    rule = Row(
        rule_id=1, check_name="isPrimaryKey", table_name="visits", field_name="id"
    )
    with measured(spark, tmp_path / "log") as metrics:
        (counts_df,) = repeated_keys(Dataset({"visits": visits_df}), [rule])
        assert to_multiset(counts_df) == to_multiset([(1, 4, 100_005)])
    assert metrics.rows_shuffled < 10_000
