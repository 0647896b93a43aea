"""Tests for key-based updates, deletes and inserts, duplicate rows and table diffs."""

import pytest

from careloom.operators import copies, diff, keyed
from careloom.runtime import materialize
from tests.support import NO_BROADCASTS, to_multiset, make_df, measured, settings

ROWS = [(1, "a"), (1, "b"), (2, "c"), (3, None), (None, "d")]


def test_update_writes_nulls_and_preserves_unmatched_rows(spark):
    updates_df = make_df(
        spark, "row_id text", [(1, None), (3, "new"), (9, "absent"), (None, "no key")]
    )
    result_df = keyed.update_rows(
        make_df(spark, "row_id text", ROWS), updates_df, "row_id"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, None), (1, None), (2, "c"), (3, "new"), (None, "d")]
    )


def test_restoring_deleted_rows_is_idempotent(spark):
    df = make_df(spark, "row_id text", ROWS)
    keys_df = make_df(spark, "row_id", [(1,), (None,)])
    backup_df = keyed.filter_by_keys(df, keys_df, "row_id")
    remaining_df = keyed.delete_rows(df, keys_df, "row_id")
    assert to_multiset(remaining_df) == to_multiset(ROWS[2:])
    restored_df = keyed.insert_missing(remaining_df, backup_df, "row_id")
    assert to_multiset(
        keyed.insert_missing(restored_df, backup_df, "row_id")
    ) == to_multiset(ROWS)


def test_subtract_removes_one_occurrence_per_row(spark):
    df = make_df(spark, "row_id text", [(1, None)] * 3 + [(2, "x")])
    to_remove_df = make_df(
        spark, "row_id text", [(1, None), (2, "x"), (2, "x"), (5, "y")]
    )
    assert to_multiset(copies.subtract_rows(df, to_remove_df)) == to_multiset(
        [(1, None)] * 2
    )


def test_large_repeat_count_is_split_across_partitions(spark):
    repeated_df = copies.repeat_rows(
        make_df(spark, "text copies:bigint", [("hot", 650_001), ("gone", 0)]), "copies"
    )
    partition_counts = (
        repeated_df.selectExpr("text", "spark_partition_id() AS task")
        .groupBy("text", "task")
        .count()
        .collect()
    )
    assert {row.text for row in partition_counts} == {"hot"}
    assert sum(row["count"] for row in partition_counts) == 650_001
    assert len(partition_counts) == min(7, spark.sparkContext.defaultParallelism)


def test_diff_reports_schema_changes_and_row_changes_by_key(spark):
    old_df = make_df(
        spark,
        "row_id text size:int",
        [(1, None, 1), (2, None, 2), (3, "c", 3), (None, "n", 0)],
    )
    new_df = make_df(
        spark,
        "row_id text size",
        [(1, None, "1"), (2, "b", "2"), (4, None, None), (None, "n", "0")],
    )
    old_df = old_df.selectExpr("*", "'' AS gone")
    new_df = new_df.selectExpr("*", "'' AS extra")
    assert diff.diff_columns(old_df, new_df) == {
        "added": {"extra": "string"},
        "dropped": {"gone": "string"},
        "retyped": {"size": ["int", "string"]},
    }
    assert to_multiset(diff.diff_rows(old_df, new_df, ["row_id"])) == to_multiset(
        [
            (2, "changed", (None, "2"), ("b", "2")),
            (3, "removed", ("c", "3"), None),
            (4, "added", None, (None, None)),
        ]
    )
    assert diff.diff_rows(old_df, old_df, ["row_id"]).isEmpty()


def test_digests_detect_swapped_values_and_moved_nulls(spark):
    schema = "row_id first second units:array<bigint>"
    old_df = make_df(
        spark,
        schema,
        [
            (1, "a", None, []),
            (2, "b", "b", [1, None]),
            (3, "c", "c", []),
            (4, "d", "d", []),
        ],
    )
    new_df = make_df(
        spark,
        schema,
        [
            (1, None, "a", []),
            (2, "b", "b", [None, 1]),
            (4, "c", "c", []),
            (3, "d", "d", []),
        ],
    )
    assert to_multiset(
        diff.diff_rows(old_df, new_df, ["row_id"]).select("row_id")
    ) == to_multiset(zip(range(1, 5)))


@pytest.mark.parametrize("changes, most_bytes", [(10, 0.05), (10_000, 0.5)])
def test_diff_limits_shuffle_size_when_few_rows_change(
    spark, tmp_path, changes, most_bytes
):
    def make_version(ids_df, edit_predicate: str):
        return materialize(
            ids_df.selectExpr(
                "id", f"IF({edit_predicate}, '', sha2(string(id), 256)) AS text"
            )
        )

    step = 1_000_000 // changes
    old_df = make_version(spark.range(1_000_000), "FALSE")
    new_df = make_version(
        spark.range(1_000_000, 0, -1, numPartitions=3), f"id % {step} = 1"
    )
    with measured(spark, tmp_path / "log") as metrics:
        actual = to_multiset(
            diff.diff_rows(old_df, new_df, ["id"]).select("id", "change")
        )
    changed_rows = [(row_id, "changed") for row_id in range(1, 1_000_000, step)]
    assert actual == to_multiset([(0, "removed"), (1_000_000, "added"), *changed_rows])
    assert metrics.bytes_shuffled < most_bytes * 2 * 1_000_000 * 64


def test_diff_joins_entire_tables_when_all_rows_change(spark):
    old_df, new_df = (
        spark.range(5000).selectExpr("id", f"{size} AS size") for size in (1, 2)
    )
    with settings(spark, NO_BROADCASTS):
        assert to_multiset(diff.diff_rows(old_df, new_df, ["id"]).select("change")) == {
            ("changed",): 5000
        }
