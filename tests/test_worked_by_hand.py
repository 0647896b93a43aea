"""Job tests on small tables with hand-computed expected results. All patient data is synthetic."""

from datetime import datetime

import pytest

from careloom.plans import defects, listings, profiles, staging, tables, vocabulary
from tests.support import to_multiset, day, noon, rows, write_tables

TEST_MARK = "a [fkDomain issue]"
DRUG_MARK = "a [standard validity issue]"

CONCEPTS = rows(
    "concept_id vocabulary_id concept_code domain_id concept_class_id standard_concept",
    (1, "RxNorm", "salt", "Drug", "Ingredient", "S"),
    (2, "RxNorm", "acid", "Drug", "Ingredient", "S"),
    (3, "RxNorm", "form", "Drug", "Form", "S"),
    (4, "RxNorm", "combination", "Drug", "Tablet", "S"),
    (5, "CVX", "shot", "Drug", "Ingredient", "S"),
    (6, "ATC", "class", "Drug", "Group", "C"),
    (10, "LOINC", "height", "Measurement", "Test", "S"),
    (11, "SNOMED", "height", "Observation", "Finding", "S"),
    (12, "LOINC", "panel", "Measurement", "Test", "S"),
    (20, "ICD10CM", "flu", "Condition", "Disorder", "S"),
    (21, "SNOMED", "infection", "Condition", "Disorder", "S"),
)
RELATIONSHIPS = rows(
    "concept_id_1 relationship_id concept_id_2 invalid_reason",
    *(
        (concept_id, "Maps to", concept_id, None)
        for concept_id in (1, 2, 4, 5, 10, 12, 20)
    ),
    (12, "Maps to", 10, None),
    (12, "Maps to", 11, None),
    *(
        (child, "Is a", parent, None)
        for child, parent in [
            (4, 3),
            (3, 1),
            (4, 1),
            (4, 2),
            (3, 4),
            (20, 21),
            (21, 20),
        ]
    ),
    (5, "Is a", 1, "D"),
    (21, "Is a", 22, None),
)


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    enrolments = rows(
        "patient payer start_ts stop_ts",
        ("ann", "a", noon(1), noon(20)),
        ("ann", "a", noon(2), noon(3)),
        ("ann", "b", noon(21), noon(30)),
        ("ann", None, noon(32), noon(5)),
        ("ann", "a", None, noon(99)),
        ("stranger", "a", noon(1), None),
    )
    records = rows(
        "source_file patient encounter code start_ts stop_ts source_system description",
        ("medications", "ann", "e1", "combination", noon(1), noon(9), None, DRUG_MARK),
        ("medications", "ann", "e1", "combination", noon(1), noon(3), None, None),
        ("medications", "ann", "e2", "salt", noon(1), None, None, DRUG_MARK),
        ("medications", "stranger", None, "salt", noon(1), None, None, None),
        ("immunizations", "ann", None, "shot", None, None, None, None),
        ("conditions", "ann", None, "flu", noon(1), None, "icd10", None),
        ("conditions", "ann", None, "flu", noon(1), noon(2), "ICD-10-CM", None),
        ("conditions", "ann", "e1", "flu", noon(1), noon(2), "ICD-10-CM", None),
        ("conditions", "ann", None, "flu", noon(1), noon(5), None, None),
    )
    return write_tables(
        tmp_path_factory.mktemp("export"),
        patients=[{"id": "ann"}],
        encounters=rows(
            "id patient encounterclass start_ts",
            ("e1", "ann", "wellness", noon(1)),
            ("e2", "ann", "wellness", noon(1)),
        ),
        observations=rows(
            "patient encounter code observation_ts value_text description",
            ("ann", "e1", "height", noon(1), "10", TEST_MARK),
            ("ann", "e2", "height", noon(1), "9", TEST_MARK),
            ("ann", "e1", "height", noon(1), "tall", "a fkDomain issue"),
            ("ann", None, "panel", None, None, TEST_MARK),
        ),
        patient_records=[
            *records,
            *({"source_file": "payer_transitions", **row} for row in enrolments),
        ],
        registries=[],
        concept=CONCEPTS,
        concept_relationship=RELATIONSHIPS,
    )


@pytest.fixture(scope="module")
def model(tmp_path_factory) -> str:
    condition_field = {
        "table_name": "cdm_condition_occurrence",
        "field_name": "condition_concept_id",
    }
    gender_rules = rows(
        "rule_id check_name concept_id gender_concept_id",
        (1, "plausibleGender", 21, 8532),
        (2, "plausibleGenderUseDescendants", 22, 8507),
        (3, "plausibleGender", 20, None),
    )
    bound_rules = rows(
        "rule_id check_name table_name field_name bound bound_date",
        (4, "plausibleValueHigh", "cdm_person", "month_of_birth", 12.0, None),
        (5, "plausibleValueHigh", "cdm_person", "month_of_birth", 20.0, None),
        (
            6,
            "plausibleValueLow",
            "cdm_condition_occurrence",
            "condition_start_date",
            None,
            day(3),
        ),
    )
    return write_tables(
        tmp_path_factory.mktemp("model"),
        cdm_person=rows(
            "person_id gender_concept_id birth_datetime month_of_birth",
            (1, 8507, noon(2), 12),
            (1, 8507, datetime(2021, 1, 3), 13),
            (2, 0, None, None),
            (3, None, None, None),
        ),
        cdm_visit_occurrence=rows(
            "visit_occurrence_id visit_start_date visit_end_date",
            (1, day(10), day(12)),
            (2, day(30), None),
        ),
        cdm_condition_occurrence=rows(
            "condition_occurrence_id person_id visit_occurrence_id condition_start_date"
            " condition_concept_id condition_source_value",
            (1, 1, 1, day(2), 21, "a"),
            (2, 1, 1, day(3), 20, None),
            (3, 2, 1, day(19), 20, None),
            (4, 3, 1, day(20), 21, None),
            (5, 1, 2, day(22), 0, "a"),
            (6, 1, 2, day(999), 0, "b"),
            (7, None, 9, day(999), 0, "b"),
            (8, 1, 1, None, 0, "B"),
            (9, 1, None, None, None, "c"),
        ),
        cdm_measurement=rows(
            "measurement_id person_id unit_concept_id unit_source_value",
            (1, 1, 0, " cm"),
        ),
        check_rules=[
            *({**condition_field, **rule} for rule in gender_rules),
            *bound_rules,
        ],
        concept=CONCEPTS,
        concept_relationship=RELATIONSHIPS,
    )


def test_coverage_spans_merge_adjacent_days_and_split_on_gaps(spark, export):
    assert to_multiset(staging.coverage_spans(spark, export)) == to_multiset(
        [
            ("ann", day(1), day(30), 3, 2, None),
            ("ann", day(32), day(32), 1, 0, 1),
            ("stranger", day(1), day(1), 1, 1, None),
        ]
    )


def test_mapping_coverage_counts_code_once_per_domain(spark, export):
    assert to_multiset(vocabulary.mapping_coverage(spark, export)) == to_multiset(
        [
            ("observations", "MEASUREMENT", 4, 2, 1.0),
            ("observations", "OBSERVATION", 1, 1, 0.25),
            ("encounters", "UNMAPPED", 2, 0, 1.0),
            ("medications", "DRUG", 4, 2, 1.0),
            ("immunizations", "DRUG", 1, 1, 1.0),
            ("conditions", "CONDITION", 3, 1, 0.75),
            ("conditions", "UNMAPPED", 1, 1, 0.25),
        ]
    )


def test_rollup_counts_record_once_per_ingredient_across_multiple_paths(spark, export):
    assert to_multiset(vocabulary.ingredient_rollup(spark, export)) == to_multiset(
        [(1, None, 4, 2), (2, None, 2, 1)]
    )


def test_prevalence_ignores_cycles_and_includes_unknown_ancestors(spark, model):
    assert to_multiset(vocabulary.descendant_prevalence(spark, model)) == to_multiset(
        [(20, 2, 4, 3), (21, 2, 4, 3), (22, 0, 4, 3)]
    )


def test_vocabulary_audit_returns_one_row_per_violation(spark, tmp_path):
    validity_columns = "valid_start_date valid_end_date"
    source_dir = write_tables(
        tmp_path,
        concept=rows(
            f"concept_id concept_name {validity_columns}",
            (1, "", day(1), day(1)),
            (2, None, day(2), day(1)),
        ),
        concept_relationship=rows(
            f"concept_id_1 concept_id_2 relationship_id {validity_columns}",
            (1, 2, "Is a", day(1), day(1)),
            (0, 9, "Is a", day(2), day(1)),
        ),
    )
    relationship_violations = (
        "reversed_dates",
        "unknown_concept_1",
        "unknown_concept_2",
    )
    assert to_multiset(vocabulary.vocabulary_audit(spark, source_dir)) == to_multiset(
        [
            ("concept", violation, 2, None, None)
            for violation in ("missing_name", "reversed_dates")
        ]
        + [
            ("concept_relationship", violation, 0, 9, "Is a")
            for violation in relationship_violations
        ]
    )


def test_traces_marked_observation_to_first_measurement_of_visit(spark, export):
    assert to_multiset(defects.trace_marked_observations(spark, export)) == to_multiset(
        [(1, 10, 11, "ann", "e1", noon(1), "height", TEST_MARK)]
    )


def test_traces_marked_medication_to_all_exposures_with_same_code_and_date(
    spark, export
):
    assert to_multiset(defects.trace_marked_medications(spark, export)) == to_multiset(
        (exposure_id, 4, 6, "ann", "e1", noon(1), "combination", DRUG_MARK)
        for exposure_id in (1, 2)
    )


@pytest.mark.parametrize(
    "table, columns, expected",
    [
        (
            "measurement",
            "measurement_concept_id value_source_value",
            [(10, "9"), (10, "10"), (10, "tall"), (10, None), (12, None)],
        ),
        (
            "observation",
            "observation_source_concept_id value_as_string visit_occurrence_id",
            [*[(0, None, None)] * 2, (10, "10", 1), (10, "9", 1), (10, "tall", 1)]
            + [(20, None, 1), (20, None, None), (12, None, None)],
        ),
        (
            "condition_occurrence",
            "condition_concept_id condition_end_date visit_occurrence_id",
            [(0, day(5), None), (20, day(2), 1), (20, day(2), None), (20, None, None)],
        ),
        (
            "drug_exposure",
            "drug_concept_id days_supply",
            [(4, 2), (4, 8), (1, 0), (5, 0)],
        ),
    ],
)
def test_event_ids_break_timestamp_ties_on_remaining_columns(
    spark, export, table, columns, expected
):
    result_df = getattr(tables, f"build_{table}")(spark, export).select(
        f"{table}_id", *columns.split()
    )
    assert to_multiset(result_df) == to_multiset(
        (row_id, *row) for row_id, row in enumerate(expected, start=1)
    )


def test_unmapped_values_are_ranked_by_row_count_then_code_point(spark, model):
    field = "condition_source_value"
    assert to_multiset(profiles.unmapped_source_values(spark, model)) == to_multiset(
        [(field, "b", 2, 2, 1, 1), (field, "B", 1, 1, 1, 2), (field, "a", 1, 2, 1, 3)]
        + [("unit_source_value", " cm", 1, 1, 1, 1)]
    )


def test_after_birth_check_treats_dates_as_midnight_and_joins_duplicate_persons(
    spark, model
):
    violations_df = listings.check_after_birth(spark, model).select(
        "field_name", "row_id", "birth_datetime"
    )
    assert to_multiset(violations_df) == to_multiset(
        ("condition_start_date", 1, birth_ts)
        for birth_ts in (noon(2), datetime(2021, 1, 3))
    )


def test_within_visit_check_has_seven_day_tolerance(spark, model):
    violations_df = listings.check_within_visit(spark, model).select(
        "row_id", "event_date", "visit_end_date"
    )
    assert to_multiset(violations_df) == to_multiset(
        [(1, day(2), day(12)), (4, day(20), day(12)), (5, day(22), None)]
    )


def test_gender_check_flags_zero_ignores_null_and_joins_duplicate_persons(spark, model):
    assert to_multiset(listings.check_gender(spark, model)) == to_multiset(
        [(1, 1, 1, 21, 8532, 8507)] * 2 + [(2, 3, 2, 20, 8507, 0)]
    )


def test_field_bounds_check_uses_tightest_inclusive_bound(spark, model):
    assert to_multiset(
        listings.check_field_bounds(spark, model).drop("table_name")
    ) == to_multiset(
        [
            ("month_of_birth", 1, "high", 13.0, None),
            ("condition_start_date", 1, "low", None, day(2)),
        ]
    )


def test_unmapped_concepts_check_flags_zero_and_ignores_null(spark, model):
    assert to_multiset(
        listings.check_unmapped_concepts(spark, model).drop("table_name")
    ) == to_multiset(
        [("gender_concept_id", 2, None), ("unit_concept_id", 1, " cm")]
        + [
            ("condition_concept_id", row_id, value)
            for row_id, value in zip(range(5, 9), "abbB")
        ]
    )
