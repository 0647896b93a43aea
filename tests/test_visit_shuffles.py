"""Shuffle volume tests for linking encounters and building the visit dimension. All data is synthetic."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from careloom.model import visits
from careloom.operators import joins
from careloom.runtime import materialize
from tests.support import to_multiset, make_df, measured, noon, settings

NUM_ENCOUNTERS = 6000
# Simulate a large export: providers and codes fit under the broadcast threshold, persons and visits don't.
SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "4k"}


def uuid_expr(seed_expr: str) -> str:
    return f"regexp_replace(md5(string({seed_expr})), '^(.{{8}})(....)(....)(....)', '$1-$2-$3-$4-')"


def make_encounters_df(spark: SparkSession, person_id_expr: str) -> DataFrame:
    """Generate two encounters per day that form one visit. The encounter with the odd ID starts earlier."""
    base_df = spark.range(NUM_ENCOUNTERS, numPartitions=1).selectExpr(
        "id",
        f"{person_id_expr} AS person_id",
        "date_add(DATE'2021-01-01', int(id DIV 2)) AS start_date",
    )
    return materialize(
        base_df.selectExpr(
            "*",
            f"{uuid_expr('~person_id')} AS patient_id",
            f"{uuid_expr('id')} AS encounter_id",
            f"{uuid_expr('id % 2')} AS provider_source_value",
            "timestampadd(HOUR, 13 - id % 2, CAST(start_date AS TIMESTAMP_NTZ)) AS start_ts",
            "CAST(NULL AS TIMESTAMP_NTZ) AS stop_ts",
            "'wellness' AS encounter_class",
            "'code' AS source_code",
            "id DIV 2 AS visit_occurrence_id",
        )
    )


def make_visits_df(encounters_df: DataFrame) -> DataFrame:
    date_exprs = "start_date AS visit_start_date", "start_date AS visit_end_date"
    representatives_df = encounters_df.filter("id % 2 = 0")
    return representatives_df.selectExpr(
        "visit_occurrence_id",
        "patient_id",
        "encounter_id",
        "encounter_class",
        *date_exprs,
    )


@pytest.mark.parametrize(
    ("crowd_rows", "most_rows"),
    [(20_000, 1.6 * NUM_ENCOUNTERS), (1000, 2.1 * NUM_ENCOUNTERS)],
)
def test_only_hot_key_visits_are_shuffled_more_than_once(
    spark, tmp_path, monkeypatch, crowd_rows, most_rows
):
    monkeypatch.setattr(joins, "_CROWD_ROWS", crowd_rows)
    linked_df = make_encounters_df(spark, "IF(id < 2000, 0, id DIV 10)")
    persons_df = materialize(linked_df.select("person_id", "patient_id").distinct())
    providers_df = materialize(
        linked_df.selectExpr(
            "provider_source_value", "id % 2 AS provider_id"
        ).distinct()
    )
    codes_df = materialize(
        make_df(spark, "source_code source_vocabulary_id:string target_concept_id", [])
    )
    # Files are laid out by ingestion batch, so a visit's encounters may span several files.
    scattered_df = materialize(
        linked_df.filter("id % 2 = 0").union(linked_df.filter("id % 2 = 1"))
    )
    assert linked_df.filter(
        joins.build_hot_key_predicate(scattered_df, ["patient_id"])
    ).count() == (2000 if crowd_rows < 2000 else 0)

    output_columns = (
        "visit_occurrence_id",
        "person_id",
        "visit_source_value",
        "visit_start_datetime",
        "provider_id",
    )
    with settings(spark, SMALL_BROADCASTS), measured(
        spark, tmp_path / "log"
    ) as metrics:
        dimension_df = visits.visit_dimension(
            make_visits_df(scattered_df),
            scattered_df,
            persons_df,
            providers_df,
            codes_df,
        )
        actual = to_multiset(
            dimension_df.select(*output_columns, "preceding_visit_occurrence_id")
        )
    representative_rows = (
        linked_df.filter("id % 2 = 0")
        .select("visit_occurrence_id", "person_id", "encounter_id")
        .collect()
    )
    assert actual == to_multiset(
        (
            visit_id,
            person_id,
            encounter_id,
            noon(visit_id + 1),
            1,
            None if visit_id == 5 * person_id else visit_id - 1,
        )
        for visit_id, person_id, encounter_id in representative_rows
    )
    assert metrics.rows_shuffled < most_rows


def test_linking_shuffles_fewer_bytes_than_raw_uuid_strings(spark, tmp_path):
    source_df = make_encounters_df(spark, "id DIV 2")
    id_columns = ("provider_source_value", "organization_id", "payer_id")
    unique_id_exprs = (
        f"{uuid_expr(f'id + {index * NUM_ENCOUNTERS}')} AS {name}"
        for index, name in enumerate(id_columns, 1)
    )
    encounters_df = source_df.selectExpr(
        "id",
        "encounter_id",
        "patient_id",
        "start_date",
        "encounter_class",
        *unique_id_exprs,
    )
    with measured(spark, tmp_path / "log") as metrics:
        actual = to_multiset(
            visits.link_encounters(encounters_df, make_visits_df(source_df))
        )
    assert actual == to_multiset(
        (*row, row.id // 2, "wellness", 2, 1) for row in encounters_df.collect()
    )
    assert metrics.bytes_shuffled < 5 * 36 * NUM_ENCOUNTERS


def test_linking_keeps_partition_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_SORTED_ROWS", 500, raising=False)
    source_df = make_encounters_df(spark, "id DIV 2")
    linked_df = visits.link_encounters(
        source_df.drop("visit_occurrence_id"), make_visits_df(source_df)
    )
    assert (
        max(
            to_multiset(
                linked_df.selectExpr("spark_partition_id()", "priority")
            ).values()
        )
        < 500
    )
