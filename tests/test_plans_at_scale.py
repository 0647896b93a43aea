"""Tests for physical plan properties that can't be verified from results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from careloom.cli import JOBS
from careloom.model import dimensions, incremental
from careloom.operators import intervals, joins
from careloom.operators.frames import aggregate_for_join
from careloom.operators.joins import lookup_join, many_to_many_join
from careloom.plans import listings, tables
from careloom.runtime import materialize
from careloom.sources.inputs import Inputs
from careloom.statements import StatementRegistry
from tests.support import assert_equals_sql, to_multiset, day, make_df, settings

# Simulate large tables on a cluster: nothing is small enough to broadcast, and a hot key skews its partition.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
ON_DEFECTIVE_MODEL = {"diagnose_defects", "describe_issues", "check_repair_recheck"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_stream_matches_sql_when_code_map_exceeds_broadcast_threshold(spark, small):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_equals_sql(
            JOBS["stream_measurements"](spark, small),
            StatementRegistry()["stream_measurements"],
            small,
        )


def test_fact_table_is_sampled_once_and_pruned_code_maps_are_broadcast(
    spark, small, written_plans, monkeypatch
):
    sampled_inputs = []
    original_sampled = joins._sampled
    monkeypatch.setattr(
        joins,
        "_sampled",
        lambda df: sampled_inputs.append(str(df.inputFiles())) or original_sampled(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert_equals_sql(
            tables.build_measurement(spark, small),
            StatementRegistry()["build_measurement"],
            small,
        )
    assert sum("observations.parquet" in files for files in sampled_inputs) == 1
    (numbering_plan,) = (
        plan
        for plan in written_plans
        if re.search("rangepartitioning.*value_as_concept_id", plan)
    )
    assert len(re.findall(r"BroadcastHashJoin \[_source_code", numbering_plan)) == 3


@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_many_to_many_join_matches_plain_join(spark, monkeypatch, nulls_match):
    monkeypatch.setattr(joins, "_PAIRS_PER_TASK", 50)
    rows_by_side = [
        [(key, i % 7) for i in range(size) for key in (1, None, i)] for size in (30, 20)
    ]
    left_df = make_df(spark, "key:int a:int", rows_by_side[0])
    right_df = make_df(spark, "key:int b:int", rows_by_side[1])
    assert to_multiset(
        many_to_many_join(left_df, right_df, ["key"], nulls_match=nulls_match)
    ) == to_multiset(
        (left_key, a, b)
        for left_key, a in rows_by_side[0]
        for right_key, b in rows_by_side[1]
        if left_key == right_key and (nulls_match or left_key is not None)
    )


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        row[1]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_location_join_avoids_skew_on_null_street_addresses(spark):
    city_exprs = ("'Ely' AS city", "'OHIO' AS state_name", "string(NULL) AS zip")
    null_exprs = (
        f"string(NULL) AS {name}"
        for name in ("birth_date", "gender", "race", "ethnicity", "street_address")
    )
    patients_df = spark.range(2000, numPartitions=1).selectExpr(
        "string(id) AS patient_id", *null_exprs, *city_exprs
    )
    locations_df = spark.range(500, numPartitions=1).selectExpr(
        "id AS location_id", "string(NULL) AS address_1", *city_exprs
    )
    assert (
        largest_partition_share(
            dimensions.patient_locations(
                materialize(patients_df), materialize(locations_df)
            )
        )
        < 0.55
    )


def test_range_join_avoids_skew_on_same_person_and_day(spark):
    visits_df = make_df(
        spark,
        "person_id visit_id first_date last_date",
        [(1, visit_id, day(1), day(1)) for visit_id in range(1000)],
    )
    points_df = visits_df.selectExpr(
        "person_id", "visit_id AS other_id", "first_date AS day"
    ).coalesce(1)
    assert (
        largest_partition_share(
            intervals.range_join(
                points_df, visits_df, ["person_id"], "day", "first_date", "last_date"
            )
        )
        < 0.55
    )


def test_aqe_skew_join_applies_to_aggregated_lookup(spark):
    ids_df = spark.range(60_000, numPartitions=8)
    events_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS person_id", "md5(string(id)) AS text"
    )
    lookup_df = aggregate_for_join(
        spark.range(60_000).selectExpr("id DIV 2 AS person_id", "id"),
        ["person_id"],
        "max(id) AS latest",
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = events_df.join(lookup_df, "person_id", "left").selectExpr(
            "count(latest)", "max(text)"
        )
        joined_df.collect()
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    df = spark.range(6000, numPartitions=5).selectExpr(
        "id", "int(array(1, 2, NULL, id)[int(id % 4)]) AS key"
    )
    lookup_df = spark.range(2, 3000).selectExpr("id DIV 2 * 2 AS key", "id AS found")
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
            df.join(lookup_df, "key", how)
        )


def test_lookup_join_distributes_duplicate_rows_without_aqe(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookup_join(df, spark.range(60_000).toDF("key"), ["key"])
        hot_key_counts = to_multiset(
            joined_df.selectExpr("key", "spark_partition_id()").filter("key = 0")
        )
    assert hot_key_counts.total() == 20_000
    assert max(hot_key_counts.values()) < 10_000


def test_listing_prunes_unused_columns(spark, small, written_plans):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        listings.check_before_death(spark, small)
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", "\n".join(written_plans))
    assert len(read_schemas) == 4
    assert all(len(schema.split(",")) <= 4 for schema in read_schemas)


def test_backfill_window_predicate_is_pushed_down(spark, small):
    window = incremental.Window.parse("2020-01-01..2020-01-31")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            Inputs(spark, small)["observations"].filter(window.holds("observation_ts"))
        )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(observation_ts.*LessThan\(observation_ts",
        plan,
    )
