"""Tests for validating event dates against a visit table too large to broadcast. All data is synthetic."""

import pytest
from pyspark.sql import Row

from careloom.defects import exercise, issues
from careloom.quality.dataset import VISIT, Dataset
from careloom.quality.field_measures import clashes, with_date_limits
from careloom.quality.violations import flag_outside_visit, get_candidate_visit_bounds
from careloom.runtime import materialize
from careloom.sources.warehouse import Warehouse
from tests.support import to_multiset, day, make_df, measured, settings

NUM_VISITS = 5000
NUM_EVENTS = 20 * NUM_VISITS
SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "100k"}
# Too early, too late, too late for the stricter row of a duplicated visit, and too early for a visit with no end date.
OUTSIDE_VISIT_EVENTS = [
    (-1, 1, day(2)),
    (-2, 2, day(28)),
    (-3, 3, day(23)),
    (-4, -1, day(2)),
]


@pytest.fixture(scope="module")
def visits(spark):
    columns = "visit_occurrence_id visit_start_date visit_end_date"
    edge_cases_df = make_df(
        spark,
        columns,
        [(3, day(10), day(15)), (-1, day(10), None), (None, day(90), day(90))],
    )
    regular_df = spark.range(NUM_VISITS).selectExpr(
        "id", "DATE'2021-01-10'", "DATE'2021-01-20'"
    )
    null_cols = (f"string(NULL) AS blank_{i}" for i in range(12))
    return materialize(
        edge_cases_df.union(regular_df).selectExpr(
            "*", "md5(string(visit_occurrence_id)) AS name", *null_cols
        )
    )


@pytest.fixture(scope="module")
def events(spark):
    passing = [
        (-5, 4, day(3)),
        (-6, 4, day(27)),
        (-7, 1, None),
        (-8, None, day(1)),
        (-9, -2, day(1)),
    ]
    edge_cases_df = make_df(
        spark,
        "observation_id visit_occurrence_id observation_date",
        OUTSIDE_VISIT_EVENTS + passing,
    )
    return materialize(
        edge_cases_df.union(
            spark.range(NUM_EVENTS).selectExpr("id", "id DIV 20", "DATE'2021-01-12'")
        )
    )


def test_joins_events_only_to_visits_with_date_violations(
    spark, events, visits, tmp_path
):
    with settings(spark, SMALL_BROADCASTS), measured(
        spark, tmp_path / "log"
    ) as metrics:
        bounds_df = get_candidate_visit_bounds(events, "observation_date", visits)
        violations_df = flag_outside_visit(
            events, "observation_date", bounds_df
        ).filter("outside_visit")
        assert to_multiset(violations_df.select(events.columns)) == to_multiset(
            OUTSIDE_VISIT_EVENTS
        )
    assert (
        bounds_df.count() == len(OUTSIDE_VISIT_EVENTS)
        and metrics.rows_shuffled < 3 * NUM_VISITS
    )


def test_find_violating_rows_does_not_shuffle_observations(
    spark, events, visits, tmp_path
):
    warehouse = Warehouse(spark)
    warehouse.write_all({"cdm_observation": events, VISIT: visits})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}), measured(
        spark, tmp_path / "log"
    ) as metrics:
        violations_df = exercise.find_violating_rows(warehouse, issues.OUTSIDE_VISIT)
        assert to_multiset(violations_df.select(events.columns)) == to_multiset(
            OUTSIDE_VISIT_EVENTS
        )
    assert metrics.rows_shuffled < 3 * NUM_VISITS


def test_with_date_limits_looks_up_only_visits_with_date_violations(
    spark, events, visits
):
    rule = Row(
        rule_id=1,
        check_name="withinVisitDates",
        table_name="events",
        field_name="observation_date",
    )
    with settings(spark, SMALL_BROADCASTS):
        joined_df = with_date_limits(
            Dataset({"events": events, VISIT: visits}), "events", [rule]
        )
        assert to_multiset(
            joined_df.filter(clashes(rule)).select(events.columns)
        ) == to_multiset(OUTSIDE_VISIT_EVENTS)
    assert not set(joined_df.inputFiles()) & set(visits.inputFiles())
