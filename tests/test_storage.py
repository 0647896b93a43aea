"""Tests for the scratch directory and the warehouse's atomic multi-table commits."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from careloom import runtime
from careloom.plans.diffing import diff_tables
from careloom.sources.upserts import read_current, upsert
from careloom.sources.warehouse import Warehouse, commit_table
from tests.support import to_multiset, make_df, local_path


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with runtime.scratch_space(spark):
        materialized_dfs = runtime.parallel_map(
            runtime.materialize, [spark.range(3), spark.range(4)]
        )
        written_paths = [
            local_path(uri) for df in materialized_dfs for uri in df.inputFiles()
        ]
        assert [df.count() for df in materialized_dfs] == [3, 4]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert checkpoint_dir.exists()
    assert all(
        path.is_relative_to(checkpoint_dir) and not path.exists()
        for path in written_paths
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_work_folder(cluster_session)


def test_writes_are_invisible_until_committed(spark, tmp_path):
    commit_table(spark.range(2), "numbers", str(tmp_path))
    writer = Warehouse(spark, str(tmp_path))
    writer.write_all({"numbers": spark.range(5), "more": spark.range(1)})
    reader = Warehouse(spark, str(tmp_path))
    assert (reader.names(), reader.read("numbers").count()) == (["numbers"], 2)
    writer.commit()
    assert Warehouse(spark, str(tmp_path)).read("numbers").count() == 5
    assert Warehouse(spark, str(tmp_path), version=1).read("numbers").count() == 2


def test_conflicting_concurrent_commit_raises(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_existing_target_requires_overwrite_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "letter.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, str(tmp_path))
    commit_table(spark.range(2), "old", str(tmp_path))
    Warehouse.create(spark, str(tmp_path), overwrite=True).commit()
    assert Warehouse(spark, str(tmp_path)).names() == []
    assert (tmp_path / "letter.txt").exists()


def test_uncommitted_first_run_does_not_block_retry(spark, tmp_path):
    Warehouse.create(spark, str(tmp_path)).write("numbers", spark.range(2))
    assert Warehouse.create(spark, str(tmp_path)).names() == []


def test_write_split_preserves_schema_for_empty_tables(spark):
    warehouse = Warehouse(spark)
    warehouse.write_split(
        make_df(spark, "name size:int", [("a", 1), ("a", 2)]), "name", ["a", "b"]
    )
    assert to_multiset(warehouse.read("a")) == to_multiset([("a", 1), ("a", 2)])
    assert warehouse.read("b").dtypes == warehouse.read("a").dtypes
    assert warehouse.read("b").isEmpty()


def test_partition_overwrite_rejects_rows_outside_target_partitions(spark):
    warehouse = Warehouse(spark)
    warehouse.replace_parts("numbers", spark.range(4), "id % 2", parts=[])
    with pytest.raises(ValueError, match="aren't being replaced"):
        warehouse.replace_parts("numbers", spark.range(4), "id % 2", parts=["0"])


def test_upsert_write_volume_scales_with_batch_size(spark):
    warehouse = Warehouse(spark)
    df = spark.range(5000).selectExpr("id", "0 AS edits")
    upsert(warehouse, "rows", df.select("id"), lambda _: df)
    base_dirs = warehouse.folders_in_use()

    def update_and_delete(existing_df):
        return existing_df.filter("id != 0").selectExpr("id", "edits + 1 AS edits")

    for step in (100, 200):
        upsert(warehouse, "rows", spark.range(0, 5000, step), update_and_delete)
    expected = [(key, (key % 100 == 0) + (key % 200 == 0)) for key in range(1, 5000)]
    assert to_multiset(read_current(warehouse, "rows")) == to_multiset(expected)
    assert (
        warehouse.folders_in_use("rows_base") == base_dirs
        and warehouse.read("rows_changes").count() <= 2 * 75
    )

    upsert(warehouse, "rows", spark.range(5000), update_and_delete)
    assert warehouse.names() == ["rows_base"]
    assert to_multiset(read_current(warehouse, "rows")) == to_multiset(
        (key, edits + 1) for key, edits in expected
    )


def test_append_supports_partition_reads_and_adds_no_directory_for_empty_batch(spark):
    warehouse = Warehouse(spark)
    for batch_df in (spark.range(0), spark.range(4), spark.range(0), spark.range(4, 5)):
        assert to_multiset(
            warehouse.append("numbers", batch_df, "id % 2")
        ) == to_multiset(batch_df)
    assert (warehouse.parts("numbers"), len(warehouse.folders_in_use())) == (
        ["0", "1"],
        3,
    )
    assert to_multiset(warehouse.read("numbers", ["0"])) == to_multiset(
        [(0,), (2,), (4,)]
    )


def test_diff_reports_schema_changes_row_counts_and_samples(spark, tmp_path):
    old_path, new_path, target = (
        str(tmp_path / name) for name in ("old", "new", "diff")
    )
    commit_table(spark.range(10).selectExpr("id", "1 AS size"), "rows", old_path)
    commit_table(
        spark.range(1, 14).selectExpr("id", "IF(id = 5, 2, 1) AS size", "'' AS extra"),
        "rows",
        new_path,
    )
    assert (
        diff_tables(
            spark,
            old_path,
            newer=new_path,
            table="rows",
            keys=["id"],
            target=target,
            samples=2,
        ).count()
        == 6
    )
    report = json.loads((tmp_path / "diff/reports/diff_rows.json").read_text())
    assert report["columns"]["added"] == {"extra": "string"}
    counts = {
        change_type: summary["count"] for change_type, summary in report["rows"].items()
    }
    assert counts == {"added": 4, "removed": 1, "changed": 1}
    assert [sample["id"] for sample in report["rows"]["added"]["samples"]] == [10, 11]


def test_rewrite_keys_rewrites_only_files_with_matching_keys(spark, tmp_path):
    root = str(tmp_path / "with a space")
    warehouse = Warehouse(spark, root)
    original_df = warehouse.write(
        "numbers", spark.range(100, numPartitions=5).selectExpr("id", "id AS size")
    )
    (original_dir,) = warehouse.folders_in_use()
    warehouse.rewrite_keys(
        "numbers", spark.range(3, 4), lambda df: df.replace(3, -3, "size")
    )
    warehouse.rewrite_keys(
        "numbers", spark.range(99, 101), lambda df: df.filter("id < 99")
    )
    warehouse.commit()
    reader = Warehouse(spark, root)
    assert to_multiset(reader.read("numbers")) == to_multiset(
        (key, -3 if key == 3 else key) for key in range(99)
    )
    assert (
        len(set(original_df.inputFiles()) & set(reader.read("numbers").inputFiles()))
        == 3
    )
    assert original_dir in reader.folders_in_use() and original_df.count() == 100


def test_string_ids_are_compressed_on_disk(spark):
    stored_df = Warehouse(spark).write(
        "ids", spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    )
    assert (
        sum(local_path(uri).stat().st_size for uri in stored_df.inputFiles())
        < 0.7 * 20_000 * 32
    )
