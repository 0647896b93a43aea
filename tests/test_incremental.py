"""Test that incremental loads and backfills reprocess only the affected data and resume after an interruption."""

from datetime import date

import pytest

from careloom.model import incremental
from careloom.model.incremental import Window
from careloom.plans.incremental import backfill_observations, incremental_condition_eras
from careloom.sources.warehouse import Warehouse
from careloom.statements import StatementRegistry
from tests.support import assert_equals_sql, stopping_at_commit

STATEMENTS = StatementRegistry()


@pytest.mark.parametrize("text", ["2020-01-01", "2020-02-01..2020-01-01", "soon.."])
def test_malformed_window_is_rejected(text):
    with pytest.raises(ValueError):
        Window.parse(text)


def test_era_loads_are_resumable_and_idempotent(spark, small, tmp_path):
    target = str(tmp_path)
    with stopping_at_commit(2), pytest.raises(InterruptedError):
        incremental_condition_eras(spark, small, target=target)
    eras = incremental_condition_eras(spark, small, target=target)
    assert_equals_sql(eras, STATEMENTS["incremental_condition_eras"], small)
    incremental_condition_eras(spark, small, target=target)
    assert Warehouse(spark, target).version == 3
    with pytest.raises(ValueError, match="overlaps"):
        incremental_condition_eras(
            spark, small, target=target, loads=["2023-06-01..2023-06-30"]
        )


def test_backfill_resumes_and_rerun_rewrites_only_affected_partitions(
    spark, small, tmp_path
):
    target = str(tmp_path)
    with stopping_at_commit(2), pytest.raises(InterruptedError):
        backfill_observations(spark, small, target=target)
    backfill_observations(spark, small, target=target)
    before = Warehouse(spark, target)
    assert before.version == 3

    first_month, second_month = before.parts(incremental.MONTHLY_OBSERVATIONS)[20:22]
    start, end = (
        date.fromisoformat(f"{month}-15") for month in (first_month, second_month)
    )
    backfill_observations(spark, small, target=target, start=start, end=end)
    after = Warehouse(spark, target)
    rewritten_dirs = set(after.folders_in_use()) - set(before.folders_in_use())
    assert sorted(path[-7:] for path in rewritten_dirs) == [first_month, second_month]
    assert_equals_sql(
        after.read(incremental.MONTHLY_OBSERVATIONS),
        STATEMENTS["stage_observations"],
        small,
    )
