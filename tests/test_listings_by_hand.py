"""Compare listings, profiles and integrity tests with hand-computed results. All patients are synthetic."""

import inspect

import pytest

from careloom.cli import JOBS
from careloom.plans import defects, listings, profiles
from careloom.sources.delimited import DIALECTS, write_csv
from careloom.sources.inputs import Inputs
from tests.support import to_multiset, day, noon, rows, write_tables
from tests.test_checks import (
    CONDITION,
    MEASUREMENT,
    ON_CONDITION,
    ON_TEST,
    VISIT,
    case_to_rule,
)

RULES = [
    ("isStandardValidConcept", *ON_CONDITION, {"threshold": 0.2}),
    ("standardConceptRecordCompleteness", *ON_CONDITION, {"threshold": 0.2}),
    ("isStandardValidConcept", *ON_TEST, {"threshold": 0.2}),
    ("plausibleUnitConceptIds", *ON_TEST, {"concept_id": 20, "allowed_units": [30]}),
    (
        "conceptValueLow",
        *ON_TEST,
        {"concept_id": 20, "unit_concept_id": 30, "bound": 5.0},
    ),
    (
        "conceptValueHigh",
        *ON_TEST,
        {"concept_id": 20, "unit_concept_id": 30, "bound": 9.0},
    ),
    ("prevalenceHigh", *ON_CONDITION, {"concept_id": 10, "bound": 0.5}),
    ("prevalenceLow", *ON_CONDITION, {"concept_id": 13, "bound": 0.1}),
    ("repeatedConcept", *ON_CONDITION, {"concept_id": 10}),
    ("repeatedConcept", VISIT, "visit_concept_id", {"concept_id": 9201}),
]
VOCABULARY = {
    "concept": rows(
        "concept_id vocabulary_id concept_code domain_id standard_concept invalid_reason",
        (10, "SNOMED", "flu", "Condition", "S", None),
        (11, "SNOMED", "grippe", "Condition", None, None),
        (12, "SNOMED", "vapours", "Condition", "S", "D"),
        (13, "SNOMED", "cold", "Condition", "S", None),
        (20, "LOINC", "sugar", "Measurement", "S", None),
    ),
    "concept_relationship": rows(
        "concept_id_1 relationship_id concept_id_2",
        (10, "Maps to", 10),
        (11, "Maps to", 13),
        (11, "Maps to", 10),
    ),
}


@pytest.fixture(scope="module")
def model(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("model"),
        cdm_person=rows(
            "person_id person_source_value",
            (1, "ann"),
            (2, "bob"),
            (2, "bob"),
            (None, ""),
        ),
        cdm_visit_occurrence=rows(
            "person_id visit_concept_id", (1, 9201), (1, 9201), (9, 9201), (9, 9202)
        ),
        cdm_condition_occurrence=rows(
            "person_id condition_concept_id",
            *[(1, 10), (None, 10)] * 2,
            *[(1, 11), (2, 12), (2, 0), (2, None)],
        ),
        cdm_measurement=rows(
            "measurement_id person_id measurement_concept_id unit_concept_id value_as_number",
            (1, 1, 20, 30, 5.0),
            *[(2, 1, 20, 30, 9.5)] * 2,
            (3, 1, 20, 31, 0.5),
            (4, 1, 20, 0, None),
            (5, 1, 20, None, 99.0),
            (6, 1, 21, 0, 0.0),
            (7, 1, 20, 30, 0.5),
        ),
        cdm_death=rows(
            "person_id cause_concept_id cause_source_value", (2, 0, "unheard of")
        ),
        check_rules=[
            case_to_rule(rule_id, *rule, None) for rule_id, rule in enumerate(RULES)
        ],
        **VOCABULARY,
    )


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("export"),
        patients=rows("id", ("ann",), ("ann",), ("bob",)),
        encounters=rows(
            "id patient encounterclass start_ts code reasoncode",
            ("e1", "ann", "wellness", noon(1), "308646001", None),
            ("e2", "ann", "wellness", noon(10), "308646001", "flu"),
            ("e3", "ann", "wellness", noon(20), "308646001", "flu"),
            ("e4", "stranger", "wellness", noon(200), None, None),
        ),
        observations=rows(
            "patient encounter observation_ts",
            ("ann", "e1", noon(70)),
            *[("ann", "e9", noon(71))] * 2,
        ),
        patient_records=rows(
            "source_file patient source_system code start_ts payer",
            ("procedures", "ann", None, "x-ray", noon(100), None),
            *[("procedures", "bob", None, "x-ray", noon(100), None)] * 2,
            ("conditions", "bob", "SNOMED-CT", "flu", noon(5), None),
            ("payer_transitions", "bob", None, None, noon(5), "unlisted"),
        ),
        registries=[],
        **VOCABULARY,
    )


def test_person_completeness_reports_per_row_and_table_and_null_id_for_all_tables(
    spark, model
):
    assert to_multiset(listings.check_person_completeness(spark, model)) == to_multiset(
        [(VISIT, 2, "bob"), (MEASUREMENT, 2, "bob")] * 2
        + [(table, None, "") for table in (VISIT, CONDITION, MEASUREMENT)]
    )


def test_unit_zero_fails_and_null_unit_passes(spark, model):
    assert to_multiset(listings.check_units(spark, model)) == to_multiset(
        [(3, 3, 1, 20, 31, None), (3, 4, 1, 20, 0, None)]
    )


def test_value_range_is_inclusive_and_applies_only_to_its_unit(spark, model):
    assert to_multiset(listings.check_value_ranges(spark, model)) == to_multiset(
        [(4, "low", 7, 20, 30, 0.5, 5.0), *[(5, "high", 2, 20, 30, 9.5, 9.0)] * 2]
    )


def test_prevalence_is_fraction_of_all_rows_and_zero_for_absent_concept(spark, model):
    assert to_multiset(
        listings.check_prevalence(spark, model).drop("check_name")
    ) == to_multiset([(6, 10, 4, 8, 0.5, 0.5, False), (7, 13, 0, 8, 0.0, 0.1, True)])


def test_repeated_concepts_check_ignores_null_person_ids(spark, model):
    repeats = listings.check_repeated_concepts(spark, model)
    assert to_multiset(repeats) == to_multiset(
        [(8, 1, CONDITION, 10, 2), (9, 1, VISIT, 9201, 2)]
    )


def test_mapping_coverage_treats_null_and_zero_as_unmapped(spark, model):
    coverage = {
        row.field_name: row[2:]
        for row in profiles.mapped_proportion(spark, model).collect()
    }
    assert coverage["condition_concept_id"] == (8, 1, 1, 0.75, True)
    assert coverage["unit_concept_id"] == (8, 1, 2, 0.625, True)
    assert coverage["measurement_concept_id"] == (8, 0, 0, 1.0, False)


def test_null_profile_treats_zero_and_empty_string_as_non_null(spark, model):
    null_stats = {
        row[:2]: row[2:] for row in profiles.null_profile(spark, model).collect()
    }
    assert null_stats["cdm_person", "person_id"] == (4, 1, 0.25)
    assert null_stats["cdm_person", "person_source_value"] == (4, 0, 0.0)
    assert null_stats[MEASUREMENT, "value_as_number"] == (8, 1, 0.125)
    assert null_stats[VISIT, "visit_end_date"] == (4, 4, 1.0)


def test_unmapped_concepts_are_listed_for_every_input_table(spark, model):
    death_violations = listings.check_unmapped_concepts(spark, model).filter(
        "table_name = 'cdm_death'"
    )
    assert to_multiset(death_violations) == to_multiset(
        [("cdm_death", "cause_concept_id", 2, "unheard of")]
    )


def test_listing_reads_tsv_and_batch_jobs_accept_dialect(spark, model, tmp_path):
    write_csv(
        Inputs(spark, model)[MEASUREMENT],
        str(tmp_path / "measurement.csv"),
        DIALECTS["tsv"],
    )
    actual = listings.check_units(spark, str(tmp_path), rules=model, dialect="tsv")
    assert to_multiset(actual) == to_multiset(listings.check_units(spark, model))
    jobs_without_dialect = {
        name
        for name in JOBS
        if not {"dialect", "options"} & set(inspect.signature(JOBS[name]).parameters)
    }
    assert all(
        name.startswith(("stream_", "load_", "restore_table"))
        for name in jobs_without_dialect
    )


def test_events_more_than_sixty_days_after_first_certified_death_are_flagged(
    spark, export
):
    assert to_multiset(listings.check_before_death(spark, export)) == to_multiset(
        [("observations", "ann", None, noon(71), day(10), 61)] * 2
        + [("procedures", "ann", "x-ray", noon(100), day(10), 90)]
    )


def test_injected_missing_persons_are_detected_until_repaired(spark, export):
    stages = defects.plant_missing_persons(
        spark, export, without_procedures=1
    ).collect()
    assert {("era" in row.issue_code, row.stage): row[2:] for row in stages} == {
        **{(False, stage): (3, 0) for stage in ("original", "repaired")},
        **{(True, stage): (1, 0) for stage in ("original", "repaired")},
        (False, "planted"): (2, 1),
        (True, "planted"): (0, 1),
    }
