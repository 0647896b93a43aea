"""Tests for validating multiple tables against a visit table too large to broadcast. All rows are synthetic."""

import pytest
from pyspark.sql import Row

from careloom.operators.frames import union_all
from careloom.quality.dataset import VISIT, Dataset
from careloom.quality.field_measures import related_date_faults
from careloom.runtime import materialize
from tests.support import to_multiset, day, make_df, measured, settings

NUM_VISITS = 20_000
NUM_TABLES = 4


@pytest.mark.parametrize("limit", ["100k", "1b"])
def test_visit_table_is_shuffled_once_for_all_event_tables(spark, tmp_path, limit):
    columns = "visit_occurrence_id visit_start_date visit_end_date"
    edge_cases_df = make_df(
        spark,
        columns,
        [(3, day(10), day(15)), (-1, day(10), None), (None, day(90), day(90))],
    )
    visits_df = spark.range(NUM_VISITS).selectExpr(
        "id", "DATE'2021-01-10'", "DATE'2021-01-20'"
    )
    tables = {
        VISIT: materialize(
            edge_cases_df.union(visits_df).selectExpr(
                "*", "md5(string(visit_occurrence_id)) AS name"
            )
        )
    }
    passing_rows = [
        (4, day(3)),
        (4, day(27)),
        (3, None),
        (None, day(1)),
        (-2, day(1)),
        (-1, day(90)),
        (100, day(12)),
    ]
    for table_index in range(NUM_TABLES):
        failing_rows = [
            (3, day(23)),
            (3, day(23)),
            (-1, day(2)),
            *((100 + offset, day(28)) for offset in range(table_index)),
        ]
        tables[f"events_{table_index}"] = make_df(
            spark, "visit_occurrence_id event_date", passing_rows + failing_rows
        )
    rules = [
        Row(
            rule_id=table_index,
            check_name="withinVisitDates",
            table_name=f"events_{table_index}",
            field_name="event_date",
        )
        for table_index in range(NUM_TABLES)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}), measured(
        spark, tmp_path / "log"
    ) as metrics:
        violation_counts = to_multiset(
            union_all(related_date_faults(Dataset(tables), rules))
        )
    assert violation_counts == to_multiset(
        (table_index, 3 + table_index, 10 + table_index)
        for table_index in range(NUM_TABLES)
    )
    assert metrics.rows_shuffled < 1.1 * NUM_VISITS
