"""Build per-person date intervals: observation periods, insurance coverage, and condition and drug eras."""

from pyspark.sql import DataFrame

from careloom.functions.sql import literal_columns
from careloom.model import concepts
from careloom.model.dimensions import with_person_id
from careloom.model.origins import get_origin_columns
from careloom.model.vocabulary import roll_up
from careloom.operators.frames import aggregate
from careloom.operators.intervals import collapse_intervals, assign_spans
from careloom.operators.numbering import assign_ids

ERA_GAP_DAYS = 30


def compute_care_periods(encounters: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Compute each patient's period from first to last staged encounter, plus any extra aggregates."""
    return aggregate(
        encounters,
        ["patient_id"],
        "min(start_date) AS period_start",
        "max(coalesce(end_date, start_date)) AS period_end",
        *extra_aggregates,
    )


def observation_period(encounters: DataFrame, persons: DataFrame) -> DataFrame:
    """Build the observation period table, with one period for each person who has an encounter."""
    periods = (
        compute_care_periods(encounters)
        .join(persons, "patient_id")
        .selectExpr(
            "person_id",
            "period_start AS observation_period_start_date",
            "period_end AS observation_period_end_date",
            *literal_columns(period_type_concept_id=concepts.DERIVED_PERIOD),
        )
    )
    return assign_ids(periods, ["person_id"], "observation_period_id")


def payer_plan_period(
    enrolments: DataFrame, payers: DataFrame, persons: DataFrame
) -> DataFrame:
    """Build the payer plan period table without merging enrolments, using the payer name as the plan."""
    with_payers = with_person_id(enrolments, persons).join(payers, "payer_id", "left")
    periods = with_payers.selectExpr(
        "person_id",
        "start_date AS payer_plan_period_start_date",
        "coalesce(end_date, start_date) AS payer_plan_period_end_date",
        "payer_id AS payer_source_value",
        "payer_name AS plan_source_value",
        *get_origin_columns(enrolments),
    )
    return assign_ids(periods, periods.columns, "payer_plan_period_id").selectExpr(
        "*",
        *literal_columns(
            payer_concept_id=concepts.UNMAPPED, plan_concept_id=concepts.UNMAPPED
        ),
    )


def compute_coverage_spans(enrolments: DataFrame) -> DataFrame:
    """Compute each patient's continuous coverage spans across all payers, and the gaps between them."""
    intervals = enrolments.filter("start_date IS NOT NULL").selectExpr(
        "patient_id",
        "payer_id",
        "start_date",
        "greatest(start_date, end_date) AS end_date",
    )
    return aggregate(
        assign_spans(intervals, ["patient_id"], "start_date", "end_date", gap_days=1),
        ["patient_id", "span_number"],
        "min(start_date) AS span_start",
        "max(end_date) AS span_end",
        "count(*) AS enrolment_count",
        "count(DISTINCT payer_id) AS payer_count",
        "datediff(min(start_date), max(previous_span_end)) - 1L AS days_uncovered_before",
    ).drop("span_number")


def condition_spans(occurrences: DataFrame) -> DataFrame:
    """Project condition occurrences to the input schema of the era functions."""
    return occurrences.selectExpr(
        "person_id",
        "condition_concept_id AS concept_id",
        "condition_start_date AS start_date",
        "condition_end_date AS end_date",
    )


def drug_spans(exposures: DataFrame) -> DataFrame:
    """Project drug exposures to the input schema of the era functions, filling null end dates from `days_supply`."""
    supply_end_expr = "IF(days_supply > 0, date_add(drug_exposure_start_date, CAST(days_supply AS INT)), NULL)"
    return exposures.selectExpr(
        "person_id",
        "drug_concept_id AS concept_id",
        "drug_exposure_start_date AS start_date",
        f"coalesce(drug_exposure_end_date, {supply_end_expr}) AS end_date",
    )


def prepare_era_input(spans: DataFrame, person: str) -> DataFrame:
    """Drop unmapped spans, default null end dates to start + 1 day, and clamp end dates that precede the start."""
    return spans.filter(f"concept_id != {concepts.UNMAPPED}").selectExpr(
        person,
        "concept_id",
        "start_date",
        "greatest(start_date, coalesce(end_date, date_add(start_date, 1))) AS end_date",
    )


def merge_conditions(
    spans: DataFrame,
    person: str = "person_id",
    gap_days: int = ERA_GAP_DAYS,
    running_max: bool = False,
) -> DataFrame:
    """Merge spans into eras per `person` and condition, with an `occurrence_count` for each era."""
    intervals = prepare_era_input(spans, person)
    keys = [person, "concept_id"]
    return collapse_intervals(
        intervals,
        keys,
        "start_date",
        "end_date",
        gap_days,
        count="occurrence_count",
        running_max=running_max,
    )


def merge_drugs(
    spans: DataFrame,
    ingredients: DataFrame,
    person: str = "person_id",
    gap_days: int = ERA_GAP_DAYS,
    running_max: bool = False,
) -> DataFrame:
    """Merge spans into eras per `person` and ingredient, with an `exposure_count` and total `days` for each era."""
    days_expr = "CAST(datediff(end_date, start_date) AS BIGINT) AS days"
    return collapse_intervals(
        roll_up(
            prepare_era_input(spans, person),
            ingredients,
            "concept_id",
            keep=[person, "start_date", "end_date", days_expr],
        ),
        [person, "concept_id"],
        "start_date",
        "end_date",
        gap_days,
        count="exposure_count",
        measures={"days": "sum"},
        running_max=running_max,
    )


def condition_era(merged: DataFrame) -> DataFrame:
    """Build the condition era table."""
    eras = merged.selectExpr(
        "person_id",
        "concept_id AS condition_concept_id",
        "start_date AS condition_era_start_date",
        "end_date AS condition_era_end_date",
        "occurrence_count AS condition_occurrence_count",
    )
    return assign_ids(eras, eras.columns, "condition_era_id")


def drug_era(merged: DataFrame) -> DataFrame:
    """Build the drug era table. `gap_days` is the era's duration minus its total exposure days, floored at zero."""
    eras = merged.selectExpr(
        "person_id",
        "concept_id AS drug_concept_id",
        "start_date AS drug_era_start_date",
        "end_date AS drug_era_end_date",
        "exposure_count AS drug_exposure_count",
        "greatest(datediff(end_date, start_date) - days, 0) AS gap_days",
    )
    return assign_ids(eras, eras.columns, "drug_era_id")
