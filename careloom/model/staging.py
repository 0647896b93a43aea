"""Staging: rename, cast and normalise the columns of the raw tables. No row is dropped, repaired or merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from careloom.functions.parsing import as_date, as_number
from careloom.functions.sql import day_of, normalize_text, is_in
from careloom.model.origins import get_origin_columns
from careloom.sources.schemas import CLINICAL_FILES, ENROLMENT_DETAILS


def stage_patients(patients: DataFrame) -> DataFrame:
    """Stage patients, casting the raw string columns. Unparseable dates and numbers become null."""
    return patients.selectExpr(
        "id AS patient_id",
        f"{as_date('birthdate')} AS birth_date",
        f"{as_date('deathdate')} AS death_date",
        *(
            f"{normalize_text(name)} AS {name}"
            for name in ("gender", "race", "ethnicity", "state_name")
        ),
        *(f"trim({name}) AS {name}" for name in ("city", "zip", "county")),
        "trim(address) AS street_address",
        f"{as_number('lat')} AS latitude",
        f"{as_number('lon')} AS longitude",
        *(
            f"{as_number(name)} AS {name}"
            for name in ("healthcare_expenses", "healthcare_coverage", "income")
        ),
        *get_origin_columns(patients),
    )


def stage_encounters(encounters: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage encounters, adding date columns, a lower-case encounter class and the source vocabulary."""
    return encounters.selectExpr(
        "id AS encounter_id",
        "patient AS patient_id",
        "provider AS provider_source_value",
        "organization AS organization_id",
        "payer AS payer_id",
        "start_ts",
        "stop_ts",
        f"{day_of('start_ts')} AS start_date",
        f"{day_of('stop_ts')} AS end_date",
        "lower(trim(encounterclass)) AS encounter_class",
        "code AS source_code",
        "'SNOMED' AS source_vocabulary_id",
        "base_encounter_cost AS base_cost",
        "total_claim_cost AS total_cost",
        "payer_coverage",
        "reasoncode AS reason_code",
        *keep,
        *get_origin_columns(encounters),
    )


def stage_observations(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage observations, parsing the mixed-type value as a number where possible and keeping the original text."""
    return observations.selectExpr(
        "patient AS patient_id",
        "encounter AS encounter_id",
        "observation_ts",
        f"{day_of('observation_ts')} AS observation_date",
        "lower(trim(category)) AS category",
        "code AS source_code",
        "'LOINC' AS source_vocabulary_id",
        "trim(units) AS unit_source_value",
        "trim(value_type) AS value_type",
        f"{as_number('value_text')} AS numeric_value",
        "value_text AS value_source_value",
        *keep,
        *get_origin_columns(observations),
    )


def stage_clinical_records(
    records: DataFrame, files: Sequence[str] = CLINICAL_FILES
) -> DataFrame:
    """Stage records from the clinical files, adding date columns and the source vocabulary.

    Only conditions and allergies specify their own code system; the other files each have a fixed one.
    """
    system_expr = normalize_text("source_system")
    vocabulary_expr = f"""
        CASE WHEN source_file = 'medications' THEN 'RXNORM'
             WHEN source_file = 'immunizations' THEN 'CVX'
             WHEN source_file IN ('procedures', 'devices') OR {system_expr} = 'SNOMED-CT' THEN 'SNOMED'
             WHEN source_file = 'conditions' AND {system_expr} = 'ICD-10-CM' THEN 'ICD10CM'
             ELSE {system_expr} END"""
    stop_expr = "IF(source_file = 'immunizations', NULL, stop_ts)"
    return records.filter(is_in("source_file", files)).selectExpr(
        "source_file",
        "patient AS patient_id",
        "encounter AS encounter_id",
        "start_ts",
        f"{stop_expr} AS stop_ts",
        f"{day_of('start_ts')} AS start_date",
        f"{day_of(stop_expr)} AS end_date",
        "code AS source_code",
        f"{vocabulary_expr} AS source_vocabulary_id",
        "IF(source_file = 'medications', dispenses, NULL) AS quantity",
        "IF(source_file = 'devices', udi, NULL) AS unique_device_id",
        "description AS source_description",
        "base_cost",
        "totalcost AS total_cost",
        *get_origin_columns(records),
    )


def stage_payer_transitions(records: DataFrame) -> DataFrame:
    """Stage enrolments as date ranges. Secondary payer, plan ownership and owner are null if the export lacks them."""
    secondary_payer, ownership, owner = (
        name if name in records.columns else "string(NULL)"
        for name in ENROLMENT_DETAILS
    )
    return records.filter("source_file = 'payer_transitions'").selectExpr(
        "patient AS patient_id",
        "memberid AS member_id",
        f"{day_of('start_ts')} AS start_date",
        f"{day_of('stop_ts')} AS end_date",
        "payer AS payer_id",
        f"{secondary_payer} AS secondary_payer_id",
        f"{ownership} AS plan_ownership",
        f"{owner} AS owner_name",
        *get_origin_columns(records),
    )


def stage_organizations(registries: DataFrame) -> DataFrame:
    """Stage organizations, trimming the city and normalising the state name."""
    return registries.filter("source_file = 'organizations'").selectExpr(
        "id AS organization_id",
        "full_name AS organization_name",
        "trim(city) AS city",
        f"{normalize_text('state_name')} AS state_name",
        "zip",
        "address",
        "lat AS latitude",
        "lon AS longitude",
        "phone",
        "revenue",
        "utilization",
    )


def stage_providers(registries: DataFrame) -> DataFrame:
    """Stage providers, normalising the gender value."""
    return registries.filter("source_file = 'providers'").selectExpr(
        "id AS provider_source_value",
        "full_name AS provider_name",
        "organization AS organization_id",
        f"{normalize_text('gender')} AS gender_source_value",
        "speciality AS specialty_source_value",
    )


def stage_payers(registries: DataFrame) -> DataFrame:
    """Stage payers."""
    return registries.filter("source_file = 'payers'").selectExpr(
        "id AS payer_id",
        "full_name AS payer_name",
        "ownership",
        "city",
        "state_name",
        "zip",
        "phone",
    )


def stage_states(registries: DataFrame) -> DataFrame:
    """Stage the lookup table that maps state names to abbreviations."""
    return registries.filter("source_file = 'states'").selectExpr(
        f"{normalize_text('full_name')} AS state_name",
        f"{normalize_text('id')} AS state_abbreviation",
    )
