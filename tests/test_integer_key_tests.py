"""Key integrity tests on integer ids, which are packed many per row for counting. All rows are synthetic."""

from careloom.quality.integrity import KeyColumn, run_tests
from tests.support import NO_BROADCASTS, to_multiset, make_df, measured, settings

NUM_IDS = 32_000


def test_integer_keys_are_validated_without_shuffling_one_row_per_key(spark, tmp_path):
    invalid_rows = [(7, -1), (7, -1), (-3, None), (-3, NUM_IDS), (None, 5), (None, 5)]
    tables = {
        "events": make_df(spark, "event_id visit_id", invalid_rows).union(
            spark.range(NUM_IDS).selectExpr("id", "id")
        ),
        "visits": spark.range(NUM_IDS).union(spark.range(9)).toDF("visit_id"),
        "notes": spark.range(0).toDF("note_id"),
    }
    columns = [
        KeyColumn("events", "event_id", unique=True),
        KeyColumn("events", "visit_id", unique=True, parent=("visits", "visit_id")),
        KeyColumn("notes", "note_id", unique=True),
    ]
    with settings(spark, NO_BROADCASTS), measured(spark, tmp_path / "log") as metrics:
        results = to_multiset(run_tests(tables, columns).drop("table_name"))
    assert results == to_multiset(
        [
            ("event_id", "not_null", NUM_IDS + 6, 2),
            ("event_id", "unique", NUM_IDS + 6, 2),
            ("visit_id", "not_null", NUM_IDS + 6, 1),
            ("visit_id", "unique", NUM_IDS + 6, 2),
            ("visit_id", "relationships", NUM_IDS + 6, 3),
            ("note_id", "not_null", 0, 0),
            ("note_id", "unique", 0, 0),
        ]
    )
    assert metrics.rows_shuffled < NUM_IDS * 1.5
