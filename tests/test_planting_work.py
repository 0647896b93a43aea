"""Tests that injecting a few defects does not shuffle entire tables. All rows are synthetic."""

from careloom.defects import planting
from tests.support import to_multiset, day, measured, settings

NUM_VISITS = 5000


def injected_defect_backup_ids(spark, first_visit: int):
    events_df = spark.range(4 * NUM_VISITS).selectExpr(
        "id", "id DIV 4 AS visit_occurrence_id", "DATE'2021-01-01' AS on_date"
    )
    visits_df = spark.range(first_visit, NUM_VISITS).selectExpr(
        "id AS visit_occurrence_id", "DATE'2021-01-02' AS visit_end_date"
    )
    injection = planting.inject_date_outside_visit(
        events_df, "id", "on_date", visits_df
    )
    assert to_multiset(
        injection.table.filter(f"on_date = '{day(32)}'").select("id")
    ) == to_multiset(injection.backup.select("id"))
    return sorted(row.id for row in injection.backup.collect())


def test_injection_targets_lowest_event_ids_without_full_shuffle(spark, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}), measured(
        spark, tmp_path / "log"
    ) as metrics:
        assert injected_defect_backup_ids(spark, first_visit=0) == list(range(10))
    assert metrics.rows_shuffled < NUM_VISITS / 10


def test_injection_skips_events_without_matching_visit(spark):
    assert injected_defect_backup_ids(spark, first_visit=2) == list(range(8, 18))
