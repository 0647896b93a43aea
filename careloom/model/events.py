"""Build the six event tables by enriching staged records with person, concept, visit, provider and event ids.

Each table maps records within its own domain, but records aren't routed by domain: an observation is written
to both the measurement and observation tables, with concept 0 where the domain doesn't match.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from careloom.functions.sql import literal_columns, day_of
from careloom.model import concepts
from careloom.model.gathering import RECORD_BLOCK, attach_context
from careloom.model.origins import get_origin_columns
from careloom.model.visits import VISIT_DETAIL_OFFSET
from careloom.model.vocabulary import map_concepts, map_source_concepts
from careloom.operators.joins import KeySample
from careloom.operators.numbering import assign_ids, assign_ids_by_block

# Some diagnoses use the short name ICD10 for the ICD10CM vocabulary.
CONDITION_VOCABULARY = (
    "IF(source_vocabulary_id = 'ICD10', 'ICD10CM', source_vocabulary_id)"
)

# Maximum length of text values in the CDM observation table.
OBSERVATION_TEXT_LENGTH = 50

_CONTEXT_COLUMNS = (
    "visit_occurrence_id",
    f"visit_occurrence_id + {VISIT_DETAIL_OFFSET} AS visit_detail_id",
    "provider_id",
)

_SOURCE_CODE_COLUMNS = ("source_code", "source_vocabulary_id")


def _ensure_context(
    records: DataFrame,
    persons: DataFrame,
    context: DataFrame,
    *extra_sample_columns: str,
) -> tuple[DataFrame, KeySample]:
    """Return the records with context columns, plus a key sample. In a full build the context is already attached."""
    if "person_id" in records.columns:
        return records, KeySample(records, *_SOURCE_CODE_COLUMNS, *extra_sample_columns)
    sample = KeySample(
        records,
        "patient_id",
        "encounter_id",
        *_SOURCE_CODE_COLUMNS,
        *extra_sample_columns,
    )
    return attach_context(records, persons, context, sample), sample


def _assign_event_ids(
    events: DataFrame, sort_keys: Sequence[str], id_column: str, *output_exprs: str
) -> DataFrame:
    """Assign ids ordered by person, start time and `sort_keys`, then select `id_column` and `output_exprs`.

    `sort_keys` must list every other column the table takes from a record, so ids never depend on
    input order. Only those columns are sorted; dates and constants are derived afterwards.
    """
    columns = ["person_id", "start_ts", *sort_keys, *get_origin_columns(events)]
    if RECORD_BLOCK in events.columns:
        with_ids = assign_ids_by_block(
            events.selectExpr(*columns, RECORD_BLOCK), RECORD_BLOCK, columns, id_column
        )
    else:
        with_ids = assign_ids(events.selectExpr(*columns), columns, id_column)
    return with_ids.selectExpr(id_column, *output_exprs, *get_origin_columns(events))


def _date_and_datetime_columns(timestamp: str, prefix: str) -> tuple[str, str]:
    return f"{day_of(timestamp)} AS {prefix}_date", f"{timestamp} AS {prefix}_datetime"


def _fill_missing_end(records: DataFrame) -> DataFrame:
    """Fill null end timestamps and dates with the corresponding start values."""
    return records.selectExpr(
        "* EXCEPT (stop_ts, end_date)",
        "coalesce(stop_ts, start_ts) AS stop_ts",
        "coalesce(end_date, start_date) AS end_date",
    )


def map_conditions(
    conditions: DataFrame, standard_map: DataFrame, sample: KeySample | None = None
) -> DataFrame:
    """Add `concept_id` and `source_concept_id` to staged conditions."""
    return map_concepts(
        conditions,
        standard_map,
        "concept_id",
        domain="CONDITION",
        source_into="source_concept_id",
        vocabulary=CONDITION_VOCABULARY,
        sample=sample,
    )


def map_drugs(
    drugs: DataFrame, standard_map: DataFrame, sample: KeySample | None = None
) -> DataFrame:
    """Add `concept_id` and `source_concept_id` to staged medications and immunizations, filling null end times."""
    return map_concepts(
        _fill_missing_end(drugs),
        standard_map,
        "concept_id",
        domain="DRUG",
        source_into="source_concept_id",
        sample=sample,
    )


def _map_standard_and_source_concepts(
    events: DataFrame,
    standard_map: DataFrame,
    source_map: DataFrame,
    domain: str,
    sample: KeySample,
) -> DataFrame:
    """Add the standard `concept_id` within `domain` and the code's `source_concept_id` from any domain."""
    mapped = map_concepts(
        events, standard_map, "concept_id", domain=domain, sample=sample
    )
    return map_source_concepts(mapped, source_map, "source_concept_id", sample)


def _attach_context_and_concepts(
    records: DataFrame,
    persons: DataFrame,
    context: DataFrame,
    standard_map: DataFrame,
    source_map: DataFrame,
    domain: str,
) -> DataFrame:
    df, sample = _ensure_context(records, persons, context)
    return _map_standard_and_source_concepts(
        df, standard_map, source_map, domain, sample
    )


def condition_occurrence(
    conditions: DataFrame,
    persons: DataFrame,
    context: DataFrame,
    standard_map: DataFrame,
) -> DataFrame:
    """Build the condition occurrence table. End times that are null or precede the start are left unchanged."""
    sort_keys = (
        "source_code",
        "concept_id",
        "stop_ts",
        "source_concept_id",
        "provider_id",
        "visit_occurrence_id",
    )
    df, sample = _ensure_context(conditions, persons, context)
    mapped = map_conditions(df, standard_map, sample)
    return _assign_event_ids(
        mapped,
        sort_keys,
        "condition_occurrence_id",
        "person_id",
        "concept_id AS condition_concept_id",
        *_date_and_datetime_columns("start_ts", "condition_start"),
        *_date_and_datetime_columns("stop_ts", "condition_end"),
        *literal_columns(condition_type_concept_id=concepts.ENCOUNTER_RECORD),
        *_CONTEXT_COLUMNS,
        "source_code AS condition_source_value",
        "source_concept_id AS condition_source_concept_id",
    )


def drug_exposure(
    drugs: DataFrame, persons: DataFrame, context: DataFrame, standard_map: DataFrame
) -> DataFrame:
    """Build the drug exposure table from the union of medications and immunizations."""
    df, sample = _ensure_context(drugs, persons, context)
    mapped = map_drugs(df, standard_map, sample).selectExpr(
        "*",
        "CAST(coalesce(datediff(end_date, start_date), 0) AS BIGINT) AS days_supply",
        f"IF(source_file = 'medications', {concepts.PRESCRIPTION}L, {concepts.ENCOUNTER_RECORD}L) AS type_concept_id",
    )
    sort_keys = (
        "source_code",
        "days_supply",
        "concept_id",
        "stop_ts",
        "source_concept_id",
        "type_concept_id",
        "provider_id",
        "quantity",
        "visit_occurrence_id",
    )
    return _assign_event_ids(
        mapped,
        sort_keys,
        "drug_exposure_id",
        "person_id",
        "concept_id AS drug_concept_id",
        *_date_and_datetime_columns("start_ts", "drug_exposure_start"),
        *_date_and_datetime_columns("stop_ts", "drug_exposure_end"),
        "type_concept_id AS drug_type_concept_id",
        "quantity",
        "days_supply",
        *_CONTEXT_COLUMNS,
        "source_code AS drug_source_value",
        "source_concept_id AS drug_source_concept_id",
    )


def procedure_occurrence(
    procedures: DataFrame,
    persons: DataFrame,
    context: DataFrame,
    standard_map: DataFrame,
    source_map: DataFrame,
) -> DataFrame:
    """Build the procedure occurrence table."""
    sort_keys = (
        "source_code",
        "concept_id",
        "stop_ts",
        "source_concept_id",
        "provider_id",
        "visit_occurrence_id",
    )
    mapped = _attach_context_and_concepts(
        _fill_missing_end(procedures),
        persons,
        context,
        standard_map,
        source_map,
        "PROCEDURE",
    )
    return _assign_event_ids(
        mapped,
        sort_keys,
        "procedure_occurrence_id",
        "person_id",
        "concept_id AS procedure_concept_id",
        *_date_and_datetime_columns("start_ts", "procedure"),
        *_date_and_datetime_columns("stop_ts", "procedure_end"),
        *literal_columns(procedure_type_concept_id=concepts.ENCOUNTER_RECORD),
        *_CONTEXT_COLUMNS,
        "source_code AS procedure_source_value",
        "source_concept_id AS procedure_source_concept_id",
    )


def device_exposure(
    devices: DataFrame,
    persons: DataFrame,
    context: DataFrame,
    standard_map: DataFrame,
    source_map: DataFrame,
) -> DataFrame:
    """Build the device exposure table. Devices still in use have a null end date."""
    sort_keys = (
        "source_code",
        "concept_id",
        "stop_ts",
        "source_concept_id",
        "provider_id",
        "unique_device_id",
        "visit_occurrence_id",
    )
    mapped = _attach_context_and_concepts(
        devices, persons, context, standard_map, source_map, "DEVICE"
    )
    return _assign_event_ids(
        mapped,
        sort_keys,
        "device_exposure_id",
        "person_id",
        "concept_id AS device_concept_id",
        *_date_and_datetime_columns("start_ts", "device_exposure_start"),
        *_date_and_datetime_columns("stop_ts", "device_exposure_end"),
        *literal_columns(device_type_concept_id=concepts.ENCOUNTER_RECORD),
        "unique_device_id",
        *_CONTEXT_COLUMNS,
        "source_code AS device_source_value",
        "source_concept_id AS device_source_concept_id",
    )


def measurement(
    records: DataFrame, persons: DataFrame, context: DataFrame, standard_map: DataFrame
) -> DataFrame:
    """Build the measurement table from the union of observations and procedures, mapping codes, units and values."""
    df, sample = _ensure_context(
        records, persons, context, "unit_source_value", "value_source_value"
    )
    map_codes = partial(map_concepts, sample=sample)
    unit_map = standard_map.filter(
        "source_vocabulary_id = 'UCUM' AND target_vocabulary_id = 'UCUM'"
    )
    df = map_codes(
        df,
        standard_map,
        "concept_id",
        domain="MEASUREMENT",
        source_into="source_concept_id",
    )
    df = map_codes(
        df,
        unit_map,
        "unit_concept_id",
        domain="UNIT",
        code="unit_source_value",
        vocabulary=None,
    )
    df = map_codes(
        df,
        standard_map,
        "value_as_concept_id",
        domain="MEAS VALUE",
        code="value_source_value",
        vocabulary=None,
    )
    sort_keys = (
        "source_code",
        "concept_id",
        "source_concept_id",
        "provider_id",
        "unit_concept_id",
        "unit_source_value",
        "value_as_concept_id",
        "numeric_value",
        "value_source_value",
        "visit_occurrence_id",
    )
    return _assign_event_ids(
        df,
        sort_keys,
        "measurement_id",
        "person_id",
        "concept_id AS measurement_concept_id",
        *_date_and_datetime_columns("start_ts", "measurement"),
        *literal_columns(measurement_type_concept_id=concepts.ENCOUNTER_RECORD),
        "numeric_value AS value_as_number",
        "value_as_concept_id",
        "unit_concept_id",
        *_CONTEXT_COLUMNS,
        "source_code AS measurement_source_value",
        "source_concept_id AS measurement_source_concept_id",
        "unit_source_value",
        "value_source_value",
    )


def observation(
    records: DataFrame,
    persons: DataFrame,
    context: DataFrame,
    standard_map: DataFrame,
    source_map: DataFrame,
) -> DataFrame:
    """Build the observation table from the union of allergies, conditions and observations. Unmapped rows sort last."""
    df, sample = _ensure_context(records, persons, context)
    type_expr = f"IF(source_file = 'allergies', {concepts.ENCOUNTER_RECORD}L, {concepts.RECORDED_OBSERVATION}L)"
    mapped = _map_standard_and_source_concepts(
        df, standard_map, source_map, "OBSERVATION", sample
    ).selectExpr(
        "*",
        f"nullif(concept_id, {concepts.UNMAPPED}) AS mapped_concept_id",
        f"{type_expr} AS type_concept_id",
        f"left(value_source_value, {OBSERVATION_TEXT_LENGTH}) AS value_as_string",
    )
    sort_keys = (
        "mapped_concept_id",
        "source_concept_id",
        "source_code",
        "type_concept_id",
        "provider_id",
        "unit_source_value",
        "value_as_string",
        "visit_occurrence_id",
    )
    return _assign_event_ids(
        mapped,
        sort_keys,
        "observation_id",
        "person_id",
        f"coalesce(mapped_concept_id, {concepts.UNMAPPED}) AS observation_concept_id",
        *_date_and_datetime_columns("start_ts", "observation"),
        "type_concept_id AS observation_type_concept_id",
        "value_as_string",
        "unit_source_value",
        *_CONTEXT_COLUMNS,
        "source_code AS observation_source_value",
        "source_concept_id AS observation_source_concept_id",
    )
