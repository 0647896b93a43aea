"""Jobs that rebuild one model table from the raw export, leaving the target's other tables unchanged.

Each job writes the table with its full declared schema and returns only the populated columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from careloom.model import events, periods
from careloom.model.build import (
    ModelBuilder,
    conform_to_model_schema,
    create_partial_builder,
)
from careloom.runtime import scratch_space
from careloom.sources.inputs import Inputs
from careloom.sources.warehouse import Warehouse


def _rebuild_table(
    table: str,
    inputs: Inputs,
    target: str | None,
    build_fn: Callable[[ModelBuilder], DataFrame] | None = None,
) -> DataFrame:
    warehouse = Warehouse(inputs.spark, target)
    with scratch_space(inputs.spark):
        builder = create_partial_builder(inputs)
        df = build_fn(builder) if build_fn else builder.table(table)
        written_df = warehouse.write(table, conform_to_model_schema(table, df))
    warehouse.commit()
    return written_df.selectExpr(*df.columns)


def build_person(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Build the person table with birth fields, demographic concepts and home location."""
    return _rebuild_table("cdm_person", Inputs(spark, source, dialect=dialect), target)


def build_location(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Build the location table from patient addresses. The result also includes the full state name."""
    return _rebuild_with_staging(
        "cdm_location", "stg_locations", Inputs(spark, source, dialect=dialect), target
    )


def build_care_site(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Build the care site table from organizations. The result also includes each site's location."""
    return _rebuild_with_staging(
        "cdm_care_site",
        "stg_care_sites",
        Inputs(spark, source, dialect=dialect),
        target,
    )


def _rebuild_with_staging(
    table: str, staging_table: str, inputs: Inputs, target: str | None
) -> DataFrame:
    warehouse = Warehouse(inputs.spark, target)
    with scratch_space(inputs.spark):
        ModelBuilder(inputs, warehouse, store={table, staging_table}).table(table)
    warehouse.commit()
    return warehouse.read(staging_table)


def build_provider(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Build the provider table with gender concept and care site."""
    return _rebuild_table(
        "cdm_provider", Inputs(spark, source, dialect=dialect), target
    )


def build_observation_period(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Build the observation period table, spanning each person's first to last encounter."""
    return _rebuild_table(
        "cdm_observation_period", Inputs(spark, source, dialect=dialect), target
    )


def build_payer_plan_period(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Build the payer plan period table from enrolments."""
    return _rebuild_table(
        "cdm_payer_plan_period", Inputs(spark, source, dialect=dialect), target
    )


def build_cost(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Build the cost table from encounters that are linked to a visit."""
    return _rebuild_table("cdm_cost", Inputs(spark, source, dialect=dialect), target)


def build_visit_occurrence(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Build the visit occurrence table, linking each visit to the person's preceding visit."""
    return _rebuild_table(
        "cdm_visit_occurrence",
        Inputs(spark, source, vocabulary, dialect=dialect),
        target,
    )


def build_visit_detail(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Build the visit detail table with one row per visit."""
    return _rebuild_table(
        "cdm_visit_detail", Inputs(spark, source, vocabulary, dialect=dialect), target
    )


def build_death(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Build the death table from death certifications, mapping the cause to a standard condition concept."""
    return _rebuild_table(
        "cdm_death", Inputs(spark, source, vocabulary, dialect=dialect), target
    )


def build_condition_occurrence(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Build the condition occurrence table from diagnoses in several code systems."""
    return _rebuild_table(
        "cdm_condition_occurrence",
        Inputs(spark, source, vocabulary, dialect=dialect),
        target,
    )


def build_drug_exposure(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Build the drug exposure table from medications and immunizations."""
    return _rebuild_table(
        "cdm_drug_exposure", Inputs(spark, source, vocabulary, dialect=dialect), target
    )


def build_procedure_occurrence(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Build the procedure occurrence table with standard and source concepts."""
    return _rebuild_table(
        "cdm_procedure_occurrence",
        Inputs(spark, source, vocabulary, dialect=dialect),
        target,
    )


def build_device_exposure(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Build the device exposure table with each device's serial number."""
    return _rebuild_table(
        "cdm_device_exposure",
        Inputs(spark, source, vocabulary, dialect=dialect),
        target,
    )


def build_measurement(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Build the measurement table from all observations and procedures."""
    return _rebuild_table(
        "cdm_measurement", Inputs(spark, source, vocabulary, dialect=dialect), target
    )


def build_observation(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Build the observation table from all allergies, conditions and raw observations."""
    return _rebuild_table(
        "cdm_observation", Inputs(spark, source, vocabulary, dialect=dialect), target
    )


def build_condition_era(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    gap_days: int = periods.ERA_GAP_DAYS,
    running_max: bool = False,
    dialect: str = "csv",
) -> DataFrame:
    """Merge each person's occurrences of a condition into eras.

    Eras don't depend on visits or occurrence ids, so they are built directly from the mapped records.
    With `running_max`, a short occurrence nested in a long one can't split an era.
    """

    def build_eras(builder: ModelBuilder) -> DataFrame:
        conditions, persons, code_map = builder.tables(
            "stg_conditions", "stg_person_ids", "standard_code_map"
        )
        spans = events.map_conditions(conditions, code_map)
        merged_spans = periods.merge_conditions(
            spans, "patient_id", gap_days, running_max
        )
        return periods.condition_era(merged_spans.join(persons, "patient_id"))

    return _rebuild_table(
        "cdm_condition_era",
        Inputs(spark, source, vocabulary, dialect=dialect),
        target,
        build_eras,
    )


def build_drug_era(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    gap_days: int = periods.ERA_GAP_DAYS,
    running_max: bool = False,
    dialect: str = "csv",
) -> DataFrame:
    """Merge each person's exposures to an ingredient into eras, directly from the mapped records."""

    def build_eras(builder: ModelBuilder) -> DataFrame:
        medications, immunizations, persons, code_map, ingredients = builder.tables(
            "stg_medications",
            "stg_immunizations",
            "stg_person_ids",
            "standard_code_map",
            "drug_ingredients",
        )
        spans = events.map_drugs(medications.unionByName(immunizations), code_map)
        merged_spans = periods.merge_drugs(
            spans, ingredients, "patient_id", gap_days, running_max
        )
        return periods.drug_era(merged_spans.join(persons, "patient_id"))

    return _rebuild_table(
        "cdm_drug_era",
        Inputs(spark, source, vocabulary, dialect=dialect),
        target,
        build_eras,
    )
