"""Jobs that stage the raw export and derive the key mappings and visits that the model depends on."""

from pyspark.sql import DataFrame, SparkSession

from careloom.model import periods, staging, visits
from careloom.model.build import CLINICAL_TABLES, derive_table, write_clinical_tables
from careloom.operators.frames import union_all
from careloom.runtime import tidy
from careloom.sources.inputs import Inputs
from careloom.sources.warehouse import Warehouse


def stage_patients(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Cast and clean the patient file. Invalid values become null; no rows are dropped."""
    return staging.stage_patients(Inputs(spark, source, dialect=dialect)["patients"])


def stage_encounters(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Clean the encounters used to build visits, periods, deaths and costs."""
    return staging.stage_encounters(
        Inputs(spark, source, dialect=dialect)["encounters"]
    )


def stage_observations(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Clean the observations and parse their values as numbers where possible."""
    return staging.stage_observations(
        Inputs(spark, source, dialect=dialect)["observations"]
    )


def stage_patient_records(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Stage the six clinical files in a single pass and write one table per file."""
    warehouse = Warehouse(spark, target)
    write_clinical_tables(Inputs(spark, source, dialect=dialect), warehouse)
    warehouse.commit()
    return union_all(map(warehouse.read, CLINICAL_TABLES)).drop(
        "source_description", "base_cost", "total_cost"
    )


def stage_payer_transitions(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Stage the insurance enrolments as date ranges."""
    return staging.stage_payer_transitions(
        Inputs(spark, source, dialect=dialect)["patient_records"]
    )


@tidy
def person_ids(spark: SparkSession, source: str, *, dialect: str = "csv") -> DataFrame:
    """Map each patient id to the consecutive integer surrogate key used by all model tables."""
    return derive_table(
        Inputs(spark, source, dialect=dialect), "stg_person_ids"
    ).select("patient_id", "person_id")


@tidy
def visit_rollup(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Roll up encounters into visits with ids, merging inpatient encounters by stay and the rest by day."""
    return derive_table(Inputs(spark, source, dialect=dialect), "stg_visits")


@tidy
def encounter_visit_links(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Return each linked encounter with its visit, match priority and candidate count."""
    inputs = Inputs(spark, source, dialect=dialect)
    linked_df = derive_table(inputs, "stg_linked_encounters").filter(
        "visit_occurrence_id IS NOT NULL"
    )
    return linked_df.selectExpr(
        "encounter_id",
        "visit_occurrence_id",
        "visit_type",
        "priority",
        "candidate_count",
    )


@tidy
def visit_candidates(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Rank each encounter's candidate visits, best match first, to show how its link was chosen."""
    encounters = stage_encounters(spark, source, dialect=dialect)
    return visits.rank_visit_candidates(
        encounters, visit_rollup(spark, source, dialect=dialect)
    )


@tidy
def encounter_context(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Return the visit and provider that each encounter's events will reference."""
    return derive_table(Inputs(spark, source, dialect=dialect), "stg_encounter_context")


def coverage_spans(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Merge each patient's enrolments into spans of continuous insurance coverage."""
    enrolments = stage_payer_transitions(spark, source, dialect=dialect)
    return periods.compute_coverage_spans(enrolments).withColumnRenamed(
        "patient_id", "patient"
    )
