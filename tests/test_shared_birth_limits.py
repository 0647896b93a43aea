"""Tests for stored date rules when the person table is too large to broadcast. All rows are synthetic."""

from datetime import datetime

from careloom.quality.dataset import PERSON, Dataset
from careloom.quality.suite import list_misordered_dates, run_checks
from careloom.runtime import materialize
from careloom.sources.schemas import RULES_SCHEMA, conform_to_schema
from tests.support import to_multiset, day, make_df, measured, settings

NUM_PERSONS = 20_000


def test_person_table_is_shuffled_once_for_all_date_types(spark, tmp_path):
    persons_df = spark.range(NUM_PERSONS).selectExpr(
        "id AS person_id", "TIMESTAMP_NTZ'2021-01-10 12:00:00' AS birth_datetime"
    )
    edge_cases_df = make_df(
        spark,
        "person_id birth_datetime",
        [(3, datetime(2021, 1, 20)), (None, datetime(2030, 1, 1))],
    )
    interval_rows = [
        (1, day(10), day(11)),
        (2, None, day(9)),
        (3, day(15), day(25)),
        (None, day(1), day(1)),
    ]
    timestamp_rows = [
        (4, "2021-01-10 11:59:59"),
        (5, "2021-01-10 12:00:00"),
        (1, None),
        (-1, "1990-01-01 00:00:00"),
    ]
    timestamps_df = make_df(spark, "person_id seen:string", timestamp_rows)
    dataset = Dataset(
        {
            PERSON: materialize(
                persons_df.union(edge_cases_df).selectExpr(
                    "*", "md5(string(person_id)) AS name"
                )
            ),
            "spans": make_df(spark, "person_id start_date end_date", interval_rows),
            "zoned": timestamps_df.selectExpr(
                "person_id", "CAST(seen AS TIMESTAMP_LTZ) AS seen"
            ),
            "unzoned": timestamps_df.selectExpr(
                "string(person_id) AS person_id", "CAST(seen AS TIMESTAMP_NTZ) AS seen"
            ),
        }
    )
    rule_fields = [
        (1, "spans", "start_date"),
        (2, "spans", "end_date"),
        (3, "zoned", "seen"),
        (4, "unzoned", "seen"),
    ]
    raw_rules_df = make_df(
        spark, "rule_id table_name field_name", rule_fields
    ).selectExpr(
        "*",
        "'plausibleTemporalAfter' AS check_name",
        "'characterization' AS severity",
        f"'{PERSON}' AS other_table",
        "'birth_datetime' AS other_field",
    )
    rules_df = conform_to_schema(raw_rules_df, RULES_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        with measured(spark, tmp_path / "counting") as check_metrics:
            violation_counts = to_multiset(
                run_checks(dataset, rules_df).select(
                    "rule_id", "violations", "denominator"
                )
            )
        with measured(spark, tmp_path / "listing") as listing_metrics:
            violation_rows = to_multiset(
                list_misordered_dates(dataset, rules_df).select("rule_id", "person_id")
            )
    assert violation_counts == to_multiset([(1, 2, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4)])
    assert violation_rows == to_multiset([(1, 1), (1, 3), (2, 2), (3, 4), (4, 4)])
    assert (
        max(check_metrics.rows_shuffled, listing_metrics.rows_shuffled)
        < 1.1 * NUM_PERSONS
    )
