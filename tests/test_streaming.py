"""Streaming output must match the batch result regardless of micro-batch boundaries or failure points."""

import random
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from careloom.cli import JOBS
from careloom.sources.warehouse import Warehouse
from careloom.statements import StatementRegistry
from tests.support import (
    assert_equals_sql,
    day,
    noon,
    rows,
    stopping_at_commit,
    write_tables,
)

STREAMED_TABLES = ("observations", "encounters")


def deliver(
    source_dir: str, inbox_dir: Path, batch_index: int, num_batches: int = 3
) -> None:
    """Write one batch of a random split of the source rows to the inbox, so that any row may arrive late."""
    for table in STREAMED_TABLES:
        rows = pq.read_table(f"{source_dir}/{table}.parquet")
        shuffled_indices = random.Random(table).sample(range(len(rows)), len(rows))
        (inbox_dir / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            rows.take(shuffled_indices[batch_index::num_batches]),
            inbox_dir / f"{table}.parquet" / f"delivery-{batch_index}.parquet",
        )


@pytest.fixture
def inbox(rough, tmp_path) -> Path:
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for table in ("patients", "concept", "concept_relationship"):
        (inbox_dir / f"{table}.parquet").symlink_to(f"{rough}/{table}.parquet")
    return inbox_dir


@pytest.mark.parametrize(
    "name",
    [
        "stream_observation_periods",
        "stream_visits",
        "stream_quality_monitor",
        "stream_encounter_mismatches",
    ],
)
def test_merge_stream_recovers_from_failures_before_and_after_commit(
    spark, rough, inbox, tmp_path, name
):
    def run_stream():
        return JOBS[name](
            spark, str(inbox), target=str(tmp_path / "target"), files_per_batch=1
        )

    deliver(rough, inbox, 0)
    with stopping_at_commit(1, after=True), pytest.raises(StreamingQueryException):
        run_stream()
    deliver(rough, inbox, 1)
    deliver(rough, inbox, 2)
    with stopping_at_commit(2), pytest.raises(StreamingQueryException):
        run_stream()
    assert assert_equals_sql(run_stream(), StatementRegistry()[name], rough) > 0


@pytest.mark.parametrize(
    "name", ["stream_quality_monitor", "stream_encounter_mismatches"]
)
def test_small_batch_reads_only_nearby_month_partitions(
    spark, rough, inbox, tmp_path, monkeypatch, name
):
    deliver(rough, inbox, 0)
    JOBS[name](spark, str(inbox), target=str(tmp_path / "target"))
    late_rows = rows(
        "patient encounter observation_ts received_on", ("p", "e", noon(166), day(170))
    )
    write_tables(tmp_path / "late", observations=late_rows)
    shutil.copy(
        tmp_path / "late/observations.parquet",
        inbox / "observations.parquet/late.parquet",
    )
    months_read, original_read = set(), Warehouse.read

    def read_spy(*args):
        df = original_read(*args)
        months_read.update(
            month
            for file in df.inputFiles()
            for month in re.findall(r"part=(\d{4}-\d\d)", file)
        )
        return df

    monkeypatch.setattr(Warehouse, "read", read_spy)
    JOBS[name](spark, str(inbox), target=str(tmp_path / "target"))
    first_month, last_month = (
        ("2021-06", "2021-06")
        if name == "stream_quality_monitor"
        else ("2020-05", "2022-07")
    )
    assert first_month <= min(months_read) and max(months_read) <= last_month


def test_rejects_existing_tables_without_checkpoint(spark, small, tmp_path):
    original_target = str(tmp_path / "first")
    copied_target = str(tmp_path / "second")
    JOBS["stream_observation_periods"](spark, small, target=original_target)
    shutil.copytree(
        original_target, copied_target, ignore=shutil.ignore_patterns("checkpoints")
    )
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        JOBS["stream_observation_periods"](spark, small, target=copied_target)


def test_append_stream_processes_each_batch_exactly_once(spark, rough, inbox, tmp_path):
    def run_stream():
        return JOBS["stream_measurements"](
            spark, str(inbox), target=str(tmp_path / "target"), files_per_batch=1
        )

    deliver(rough, inbox, 0)
    initial_count = run_stream().count()
    assert run_stream().count() == initial_count
    deliver(rough, inbox, 1)
    deliver(rough, inbox, 2)
    assert (
        assert_equals_sql(
            run_stream(), StatementRegistry()["stream_measurements"], rough
        )
        > initial_count
    )
