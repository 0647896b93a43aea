"""Mark raw rows and trace their lineage into the model built from them."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from careloom.defects.planting import require_rows
from careloom.functions.sql import day_of, literal
from careloom.operators.copies import subtract_rows
from careloom.operators.frames import aggregate, aggregate_for_join
from careloom.operators.joins import null_safe_join
from careloom.runtime import materialize


class MarkerSpec(NamedTuple):
    """Specifies which raw rows to mark, the marker to put in their description, and their replacement code."""

    file: str
    table: str
    time: str
    count: int
    old_code: str
    new_code: str
    noun: str
    marker: str

    def rows_with(self, condition: str) -> str:
        """Return the condition, adding a `source_file` filter if the table combines several files."""
        return (
            condition
            if self.table == self.file
            else f"source_file = {literal(self.file)} AND {condition}"
        )


OBSERVATIONS = MarkerSpec(
    file="observations",
    table="observations",
    time="observation_ts",
    count=8,
    old_code="8302-2",
    new_code="72166-2",
    noun="observation",
    marker="[fkDomain issue]",
)
MEDICATIONS = MarkerSpec(
    file="medications",
    table="patient_records",
    time="start_ts",
    count=6,
    old_code="314231",
    new_code="1870230",
    noun="medication",
    marker="[standard validity issue]",
)


def update_first_rows(
    table: DataFrame,
    condition: str,
    order_by: Sequence[str],
    count: int,
    values: Mapping[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Update the first `count` matching rows, and return the new table and the updated rows.

    No primary key is required: among duplicate rows, only as many as were selected are updated.
    """
    sort_order = [
        col(column).asc_nulls_last()
        for column in dict.fromkeys([*order_by, *table.columns])
    ]
    selected = require_rows(
        table.filter(condition).orderBy(*sort_order).limit(count),
        count,
        f"rows with {condition}",
    )
    updated = selected.withColumns(
        {column: lit(value) for column, value in values.items()}
    )
    sort_keys = selected.selectExpr(*order_by, "TRUE AS _near").distinct()
    flagged = null_safe_join(table, sort_keys, order_by, "left")
    is_candidate = f"(_near AND {condition}) IS TRUE"
    unselected = subtract_rows(flagged.filter(is_candidate).drop("_near"), selected)
    return (
        flagged.filter(f"NOT {is_candidate}")
        .drop("_near")
        .unionByName(unselected)
        .unionByName(updated),
        updated,
    )


def mark_rows(table: DataFrame, spec: MarkerSpec) -> tuple[DataFrame, DataFrame]:
    """Recode and mark the earliest raw rows with `spec.old_code`, and return the new table and the marked rows."""
    return update_first_rows(
        table,
        spec.rows_with(f"code = {literal(spec.old_code)}"),
        [spec.time, "patient", "encounter"],
        spec.count,
        {"code": spec.new_code, "description": f"Recoded {spec.noun} {spec.marker}"},
    )


def get_marked_rows(table: DataFrame, spec: MarkerSpec) -> DataFrame:
    """Return the raw rows whose description contains the marker, using the lineage ledger's column names."""
    return table.filter(
        spec.rows_with(f"contains(description, {literal(spec.marker)})")
    ).selectExpr(
        "patient AS raw_patient",
        "encounter AS raw_encounter",
        f"{spec.time} AS raw_start",
        "code AS raw_code",
        "description AS raw_description",
    )


def _join_visits(marked: DataFrame, persons: DataFrame, visits: DataFrame) -> DataFrame:
    """Join marked rows to model visits on encounter ID, keeping only patients present in `persons`.

    The rows are materialized so that Spark knows how few there are before joining them to visits or an event table.
    """
    visit_keys = visits.selectExpr(
        "encounter_id AS raw_encounter", "visit_occurrence_id", "patient_id"
    )
    with_visits = (
        materialize(marked)
        .join(visit_keys, "raw_encounter")
        .join(persons, "patient_id", "left_semi")
    )
    return materialize(
        with_visits.join(
            persons.withColumnRenamed("patient_id", "raw_patient"), "raw_patient"
        )
    )


def _with_new_concept(
    traced: DataFrame, key: str, replacement: DataFrame, raw_columns: Sequence[str]
) -> DataFrame:
    new_concept = f"CAST({literal(replacement.first()[0])} AS BIGINT) AS new_concept_id"
    return traced.selectExpr(key, "old_concept_id", new_concept, *raw_columns)


def trace_observations(
    observations: DataFrame,
    persons: DataFrame,
    visits: DataFrame,
    measurement: DataFrame,
    concept: DataFrame,
) -> DataFrame:
    """Trace each marked observation to its visit's first measurement, which may derive from another observation.

    `new_concept_id` is the concept to inject: the first one outside the Measurement domain that matches a
    traced row's code. `persons` and `visits` are the build's person ID mapping and rolled-up visits.
    """
    marked = get_marked_rows(observations, OBSERVATIONS)
    with_visits = _join_visits(marked, persons, visits).filter(
        "patient_id = raw_patient"
    )
    join_keys = ["person_id", "visit_occurrence_id"]
    first_measurements = aggregate_for_join(
        measurement.join(with_visits, join_keys, "left_semi"),
        join_keys,
        "min(measurement_id) AS measurement_id",
        "min_by(measurement_concept_id, measurement_id) AS old_concept_id",
    )
    traced = materialize(with_visits.join(first_measurements, join_keys))
    wrong_domain_matches = traced.join(
        concept.filter("domain_id != 'Measurement'"), expr("raw_code = concept_code")
    )
    replacement = aggregate(
        wrong_domain_matches, [], "min(struct(measurement_id, concept_id)).concept_id"
    )
    return _with_new_concept(traced, "measurement_id", replacement, marked.columns)


def trace_medications(
    records: DataFrame,
    persons: DataFrame,
    visits: DataFrame,
    drug_exposure: DataFrame,
    concept: DataFrame,
) -> DataFrame:
    """Trace each marked medication to the drug exposures with the same person, visit, code and start date.

    `new_concept_id` is the concept to inject: the valid drug classification concept with the lowest ID.
    """
    marked = get_marked_rows(records, MEDICATIONS)
    with_visits = _join_visits(marked, persons, visits).selectExpr(
        "*", f"{day_of('raw_start')} AS day"
    )
    exposures = drug_exposure.selectExpr(
        "drug_exposure_id",
        "drug_concept_id AS old_concept_id",
        "person_id",
        "visit_occurrence_id",
        "drug_source_value AS raw_code",
        "drug_exposure_start_date AS day",
    )
    traced = materialize(
        exposures.join(
            with_visits, ["person_id", "visit_occurrence_id", "raw_code", "day"]
        )
    )
    drug_classes = concept.filter(
        "domain_id = 'Drug' AND standard_concept = 'C' AND invalid_reason IS NULL"
    )
    return _with_new_concept(
        traced,
        "drug_exposure_id",
        drug_classes.selectExpr("min(concept_id)"),
        marked.columns,
    )
