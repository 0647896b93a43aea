"""Tests for the data quality checks and their reports, on a dataset small enough to verify by hand."""

import json
import shutil
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from careloom.plans import listings
from careloom.quality import cleaning
from careloom.quality.catalog import CHECKS
from careloom.quality.dataset import CONDITION, MEASUREMENT, PERSON, VISIT, Dataset
from careloom.quality.default_rules import build_default_rules
from careloom.quality.suite import run_checks
from careloom.sources.delimited import write_csv
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import TABLE_SCHEMAS, MODEL_SCHEMAS, VOCABULARY_SCHEMAS
from tests.support import to_multiset, day, rows, write_tables

TABLES = {
    PERSON: rows(
        "person_id gender_concept_id birth_datetime",
        (1, 8507, datetime(2021, 1, 2, 12)),
        (1, 8507, datetime(2021, 1, 2, 12)),
        (1, 8532, None),
        (2, 8532, None),
        (None, 0, None),
        (None, None, None),
    ),
    VISIT: rows(
        "visit_occurrence_id person_id visit_start_date visit_end_date",
        (1, 1, day(10), day(12)),
        (2, 1, day(12), day(20)),
        (3, 2, day(1), day(10)),
        (4, 2, day(11), day(20)),
        (5, 9, day(5), day(4)),
    ),
    CONDITION: rows(
        "condition_occurrence_id person_id visit_occurrence_id"
        " condition_concept_id condition_start_date condition_source_value",
        (1, 1, 1, None, day(2), "a"),
        (2, 1, 1, 0, day(3), "a"),
        (3, 1, 1, 99, day(19), "b"),
        (4, 1, 1, 10, day(20), None),
        (5, 2, None, 11, day(90), None),
        (6, 2, 77, 12, day(91), None),
        (7, 2, 3, 13, None, None),
        (8, 1, None, 10, None, None),
    ),
    MEASUREMENT: rows(
        "measurement_concept_id unit_concept_id value_as_number provider_id",
        (20, 30, 5.0, " +7 "),
        (20, 30, float("nan"), "7.0"),
        (20, 31, 1.0, None),
        (20, 0, None, ""),
        (20, None, 9.0, "1"),
    ),
    "cdm_death": rows("person_id death_date", (2, day(30)), (2, day(80))),
    "cdm_condition_era": rows("person_id", (1,), (3,)),
    "cdm_note": [],
    "concept": rows(
        "concept_id domain_id concept_class_id standard_concept invalid_reason",
        (0, "Metadata", "Undefined", None, None),
        (10, "Condition", "Disorder", "S", None),
        (11, "condition", "Disorder", "C", None),
        (12, "Condition", "Finding", None, None),
        (13, "Condition", "Disorder", "S", "D"),
    ),
    "concept_relationship": rows(
        "concept_id_1 relationship_id concept_id_2 invalid_reason",
        (11, "Is a", 10, None),
        (12, "Is a", 11, None),
        (10, "Is a", 12, None),
        (13, "Is a", 10, "D"),
        (11, "Maps to", 10, None),
    ),
}

ON_CONDITION = (CONDITION, "condition_concept_id")
ON_START = (CONDITION, "condition_start_date")
ON_VISIT_END = (VISIT, "visit_end_date")
ON_TEST = (MEASUREMENT, "measurement_concept_id")

# Each case is (check name, table, field, rule parameters, (expected violations, expected denominator)).
CASES = [
    ("cdmTable", PERSON, None, {}, (0, 1)),
    ("cdmTable", "cdm_cost", None, {}, (1, 1)),
    ("cdmField", PERSON, "PERSON_ID", {}, (1, 1)),
    ("cdmField", PERSON, None, {}, (1, 1)),
    ("cdmDatatype", MEASUREMENT, "provider_id", {}, (2, 5)),
    ("isRequired", PERSON, "person_id", {}, (2, 6)),
    ("isRequired", "concept", "standard_concept", {}, (2, 5)),
    ("isRequired", "cdm_note", "note_id", {}, (0, 0)),
    ("isRequired", PERSON, "no_such_field", {}, (0, 0)),
    ("isRequired", PERSON, "person_id", {"severity": "convention"}, (0, 0)),
    ("isRequired", *ON_START, {"check_level": "CONCEPT"}, (2, 8)),
    (
        "fkClass",
        *ON_CONDITION,
        {"expected": "Disorder", "check_level": "CONCEPT"},
        (1, 8),
    ),
    ("measureValueCompleteness", *ON_START, {"check_level": "CONCEPT"}, (0, 0)),
    ("cdmTable", "concept_relationship", None, {}, (1, 1)),
    ("isRequired", "concept_relationship", "invalid_reason", {}, (0, 0)),
    ("isPrimaryKey", PERSON, "person_id", {}, (1, 2)),
    ("isPrimaryKey", CONDITION, "condition_source_value", {}, (1, 2)),
    (
        "isForeignKey",
        VISIT,
        "person_id",
        {"other_table": PERSON, "other_field": "person_id"},
        (1, 5),
    ),
    (
        "isForeignKey",
        *ON_CONDITION,
        {"other_table": "concept", "other_field": "concept_id"},
        (1, 8),
    ),
    (
        "isForeignKey",
        MEASUREMENT,
        "provider_id",
        {"other_table": PERSON, "other_field": "person_id"},
        (3, 5),
    ),
    (
        "isForeignKey",
        VISIT,
        "provider_id",
        {"other_table": "cdm_provider", "other_field": "provider_id"},
        (0, 0),
    ),
    (
        "measurePeriodOverlap",
        VISIT,
        "visit_start_date",
        {"other_field": "visit_end_date"},
        (1, 3),
    ),
    ("fkDomain", *ON_CONDITION, {"expected": "Condition"}, (2, 8)),
    ("fkDomain", *ON_CONDITION, {}, (0, 0)),
    ("fkClass", *ON_CONDITION, {"expected": "Disorder"}, (1, 8)),
    ("isStandardValidConcept", *ON_CONDITION, {}, (4, 8)),
    ("standardConceptRecordCompleteness", *ON_CONDITION, {}, (1, 8)),
    (
        "sourceConceptRecordCompleteness",
        CONDITION,
        "condition_source_concept_id",
        {},
        (0, 8),
    ),
    (
        "sourceValueCompleteness",
        CONDITION,
        "condition_source_value",
        {"other_field": ON_CONDITION[1]},
        (1, 2),
    ),
    ("mappedProportion", *ON_CONDITION, {}, (1, 1)),
    ("mappedProportion", *ON_CONDITION, {"bound": 0.75}, (0, 1)),
    ("measurePersonCompleteness", "cdm_death", "person_id", {}, (5, 6)),
    ("measurePersonCompleteness", "cdm_note", "person_id", {}, (6, 6)),
    ("measureConditionEraCompleteness", "cdm_condition_era", "person_id", {}, (1, 2)),
    (
        "measureConditionEraCompleteness",
        "cdm_condition_era",
        "condition_era_id",
        {},
        (2, 2),
    ),
    ("measureConditionEraCompleteness", "cdm_condition_era", None, {}, (0, 0)),
    ("measureValueCompleteness", *ON_START, {}, (2, 8)),
    ("plausibleValueLow", *ON_START, {"bound_date": day(3)}, (1, 8)),
    ("plausibleValueLow", *ON_START, {"bound": 3.0}, (0, 0)),
    ("plausibleValueHigh", MEASUREMENT, "value_as_number", {"bound": 5.0}, (2, 5)),
    (
        "plausibleStartBeforeEnd",
        VISIT,
        "visit_start_date",
        {"other_field": "visit_end_date"},
        (1, 5),
    ),
    (
        "plausibleTemporalAfter",
        *ON_VISIT_END,
        {"other_field": "visit_start_date"},
        (1, 5),
    ),
    (
        "plausibleTemporalAfter",
        *ON_START,
        {"other_table": VISIT, "other_field": "visit_start_date"},
        (2, 8),
    ),
    (
        "plausibleTemporalAfter",
        *ON_VISIT_END,
        {"other_table": VISIT, "other_field": "visit_start_date"},
        (1, 5),
    ),
    ("plausibleAfterBirth", *ON_START, {}, (1, 8)),
    ("plausibleBeforeDeath", *ON_START, {}, (1, 8)),
    ("plausibleDuringLife", *ON_START, {"bound": 10.0}, (2, 8)),
    ("withinVisitDates", *ON_START, {}, (2, 8)),
    (
        "plausibleGender",
        *ON_CONDITION,
        {"concept_id": 10, "gender_concept_id": 8507},
        (2, 2),
    ),
    ("plausibleGender", *ON_CONDITION, {"concept_id": 10}, (0, 0)),
    (
        "plausibleGenderUseDescendants",
        *ON_CONDITION,
        {"concept_id": 10, "gender_concept_id": 8532},
        (2, 4),
    ),
    (
        "plausibleUnitConceptIds",
        *ON_TEST,
        {"concept_id": 20, "allowed_units": [30, None]},
        (2, 5),
    ),
    (
        "plausibleUnitConceptIds",
        *ON_TEST,
        {"concept_id": 20, "allowed_units": []},
        (4, 5),
    ),
    (
        "conceptValueLow",
        *ON_TEST,
        {"concept_id": 20, "unit_concept_id": 30, "bound": 5.0},
        (0, 2),
    ),
    (
        "conceptValueHigh",
        *ON_TEST,
        {"concept_id": 20, "unit_concept_id": 30, "bound": 5.0},
        (1, 2),
    ),
    ("prevalenceLow", *ON_CONDITION, {"concept_id": 55, "bound": 0.1}, (1, 1)),
    (
        "prevalenceLow",
        "cdm_note",
        "note_type_concept_id",
        {"concept_id": 55, "bound": 0.1},
        (0, 0),
    ),
    ("prevalenceHigh", *ON_CONDITION, {"concept_id": 10, "bound": 0.25}, (0, 1)),
    ("repeatedConcept", *ON_CONDITION, {"concept_id": 10}, (1, 1)),
]


def case_to_rule(rule_id, check_name, table, field, parameters, _) -> dict:
    check_spec = CHECKS[check_name]
    return {
        "rule_id": rule_id,
        "check_name": check_name,
        "check_level": check_spec.level,
        "severity": check_spec.severity,
        "category": check_spec.category,
        "table_name": table,
        "field_name": field,
        "threshold": 0.25,
        "blocking": table == PERSON,
        **parameters,
    }


@pytest.fixture(scope="module")
def model(tmp_path_factory) -> str:
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(
            TABLE_SCHEMAS,
            MEASUREMENT,
            {**TABLE_SCHEMAS[MEASUREMENT], "provider_id": "string"},
        )
        rules = [case_to_rule(rule_id, *case) for rule_id, case in enumerate(CASES)]
        misclassified = [
            {**rule, "severity": "other", "check_level": "CONCEPT"} for rule in rules
        ]
        return write_tables(
            tmp_path_factory.mktemp("model"),
            check_rules=rules,
            lifetime_rules=misclassified,
            **TABLES,
        )


def test_cases_cover_every_check_type():
    assert {case[0] for case in CASES} == set(CHECKS)


@pytest.mark.parametrize("order", [1, -1])
def test_lists_violations_of_every_concept_class_rule_on_a_field(
    spark, model, tmp_path, order
):
    classes = enumerate(["Disorder", "Finding"])
    rules = [
        case_to_rule(rule_id, "fkClass", *ON_CONDITION, {"expected": name}, None)
        for rule_id, name in classes
    ]
    violations_df = listings.check_concept_class(
        spark, model, rules=write_tables(tmp_path, check_rules=rules[::order])
    )
    assert to_multiset(violations_df.select("rule_id", "row_id")) == to_multiset(
        [(0, 6), (1, 4), (1, 5), (1, 7), (1, 8)]
    )


@pytest.mark.parametrize(
    "listing", [listings.check_concept_class, listings.check_field_bounds]
)
def test_listing_without_rules_is_empty_with_same_schema(
    spark, model, tmp_path, listing
):
    violations_df = listing(spark, model, rules=write_tables(tmp_path, check_rules=[]))
    assert (
        violations_df.isEmpty() and violations_df.dtypes == listing(spark, model).dtypes
    )


def test_unflagged_passes_allows_null_standard_concept_flag(spark, model):
    def get_reasons(**options):
        violations_df = listings.check_standard_valid(spark, model, **options).filter(
            f"table_name = '{CONDITION}'"
        )
        return dict(violations_df.select("concept_id", "reason").collect())

    assert get_reasons() == {
        99: "unknown",
        11: "non_standard",
        12: "non_standard",
        13: "invalid",
    }
    assert get_reasons(unflagged_passes=True) == {
        99: "unknown",
        11: "non_standard",
        13: "invalid",
    }


def test_standardize_concepts_is_idempotent(spark, model):
    inputs = Inputs(spark, model)
    mapping_df = cleaning.get_standard_replacements(
        inputs["concept"], inputs["concept_relationship"]
    )
    result_df = cleaning.standardize_concepts(
        inputs[CONDITION], "condition_concept_id", mapping_df
    )
    assert [row.condition_concept_id for row in sorted(result_df.collect())] == [
        None,
        0,
        0,
        10,
        10,
        0,
        0,
        10,
    ]
    assert to_multiset(
        cleaning.standardize_concepts(result_df, "condition_concept_id", mapping_df)
    ) == to_multiset(result_df)


def test_default_rules_reference_only_declared_columns(spark):
    rules = build_default_rules(
        spark, [*(f"cdm_{table}" for table in MODEL_SCHEMAS), *VOCABULARY_SCHEMAS]
    ).collect()
    assert len({rule.rule_id for rule in rules}) == len(rules)
    for rule in rules:
        assert (
            rule.field_name is None or rule.field_name in TABLE_SCHEMAS[rule.table_name]
        )
        assert (
            rule.other_field is None
            or rule.other_field in TABLE_SCHEMAS[rule.other_table or rule.table_name]
        )
    unit_checks = {
        (rule.check_name, rule.expected)
        for rule in rules
        if rule[5:7] == (MEASUREMENT, "unit_concept_id")
    }
    assert {
        ("fkDomain", "Unit"),
        ("isStandardValidConcept", None),
        ("isForeignKey", None),
    } <= unit_checks
    assert ("isRequired", None) not in unit_checks


def test_spark_job_count_does_not_scale_with_rule_count(spark, model):
    inputs = Inputs(spark, model)
    sc = spark.sparkContext
    dataset = Dataset(inputs.model(), inputs.vocabulary())

    def count_jobs(num_copies: int) -> int:
        rules_df = inputs["check_rules"].filter("check_name NOT LIKE '%Gender%'")
        replicated_df = rules_df.selectExpr(
            "*", f"explode(sequence(1, {num_copies})) AS copy"
        )
        sc.setJobGroup(f"{num_copies} copies", "counting jobs")
        run_checks(
            dataset, replicated_df.withColumn("rule_id", expr("rule_id * 100 + copy"))
        ).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"{num_copies} copies"))

    assert count_jobs(10) <= count_jobs(1) + 5
