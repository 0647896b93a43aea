"""The table dependency graph, and a builder that builds each table at most once."""

import hashlib
import threading
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from careloom.functions.sql import literal_columns
from careloom.model import (
    dimensions,
    events,
    gathering,
    periods,
    staging,
    visits,
    vocabulary,
)
from careloom.model.concepts import UNMAPPED
from careloom.model.gathering import EVENT_RECORDS
from careloom.model.origins import ORIGIN, get_row_lineage
from careloom.runtime import (
    parallel_map,
    new_scratch_path,
    scratch_space,
    run_concurrently,
)
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import (
    CLINICAL_FILES,
    CODE_MAP_SCHEMAS,
    TABLE_SCHEMAS,
    MODEL_SCHEMAS,
    MODEL_PREFIX,
    RAW_SCHEMAS,
    conform_to_schema,
    empty_table,
)
from careloom.sources.warehouse import Warehouse


def _identity(rows: DataFrame) -> DataFrame:
    return rows


Writer = Callable[[str, DataFrame], DataFrame]

_CONTEXT_TABLES = ("stg_person_ids", "stg_encounter_context")
_EVENT_LOOKUPS = (*_CONTEXT_TABLES, "standard_code_map")
_HIERARCHY_TABLES = ("concept_ancestor", "hierarchy_index")

# Staged source files for each event table.
_RECORD_SOURCE_FILES = {
    "condition_records": ("conditions",),
    "drug_records": ("medications", "immunizations"),
    "procedure_records": ("procedures",),
    "device_records": ("devices",),
    "measurement_records": ("procedures", "observations"),
    "observation_records": ("allergies", "conditions", "observations"),
}

# Maps each table name to its builder function, followed by that function's input tables.
TABLE_BUILDERS: dict[str, tuple[Callable[..., DataFrame], *tuple[str, ...]]] = {
    "source_to_standard_vocab_map": (
        vocabulary.full_standard_map,
        "concept",
        "concept_relationship",
        "source_to_concept_map",
    ),
    "source_to_source_vocab_map": (
        vocabulary.full_source_map,
        "concept",
        "source_to_concept_map",
    ),
    "standard_code_map": (vocabulary.standard_code_map, "source_to_standard_vocab_map"),
    "source_code_map": (vocabulary.source_code_map, "source_to_source_vocab_map"),
    "drug_ingredients": (
        vocabulary.class_members,
        "concept",
        "concept_relationship",
        *_HIERARCHY_TABLES,
    ),
    "stg_patients": (staging.stage_patients, "patients"),
    "stg_encounters": (staging.stage_encounters, "encounters"),
    "stg_observations": (staging.stage_observations, "observations"),
    **{
        f"stg_{file}": (
            partial(staging.stage_clinical_records, files=[file]),
            "patient_records",
        )
        for file in CLINICAL_FILES
    },
    "stg_payer_transitions": (staging.stage_payer_transitions, "patient_records"),
    "stg_organizations": (staging.stage_organizations, "registries"),
    "stg_providers": (staging.stage_providers, "registries"),
    "stg_payers": (staging.stage_payers, "registries"),
    "stg_states": (staging.stage_states, "registries"),
    "stg_person_ids": (dimensions.person_ids, "stg_patients"),
    "stg_provider_ids": (dimensions.provider_ids, "stg_providers"),
    "stg_care_sites": (dimensions.care_sites, "stg_organizations"),
    "stg_locations": (dimensions.locations, "stg_patients", "stg_states"),
    "stg_patient_locations": (
        dimensions.patient_locations,
        "stg_patients",
        "stg_locations",
    ),
    "stg_visits": (visits.roll_up_visits, "stg_encounters"),
    "stg_linked_encounters": (visits.link_encounters, "stg_encounters", "stg_visits"),
    "stg_encounter_context": (
        visits.encounter_context,
        "stg_encounters",
        "stg_linked_encounters",
        "stg_provider_ids",
    ),
    "stg_visit_dimension": (
        visits.visit_dimension,
        "stg_visits",
        "stg_linked_encounters",
        "stg_person_ids",
        "stg_provider_ids",
        "standard_code_map",
    ),
    "cdm_person": (dimensions.person, "stg_patient_locations", "stg_person_ids"),
    "cdm_location": (_identity, "stg_locations"),
    "cdm_care_site": (_identity, "stg_care_sites"),
    "cdm_provider": (dimensions.provider, "stg_provider_ids", "stg_care_sites"),
    "cdm_observation_period": (
        periods.observation_period,
        "stg_encounters",
        "stg_person_ids",
    ),
    "cdm_payer_plan_period": (
        periods.payer_plan_period,
        "stg_payer_transitions",
        "stg_payers",
        "stg_person_ids",
    ),
    "cdm_visit_occurrence": (visits.visit_occurrence, "stg_visit_dimension"),
    "cdm_visit_detail": (visits.visit_detail, "stg_visit_dimension"),
    "cdm_cost": (visits.cost, "stg_linked_encounters"),
    "cdm_death": (
        visits.death,
        "stg_encounters",
        "stg_person_ids",
        "standard_code_map",
    ),
    **{
        name: (gathering.stack_records, *(f"stg_{file}" for file in files))
        for name, files in _RECORD_SOURCE_FILES.items()
    },
    "cdm_condition_occurrence": (
        events.condition_occurrence,
        "condition_records",
        *_EVENT_LOOKUPS,
    ),
    "cdm_drug_exposure": (events.drug_exposure, "drug_records", *_EVENT_LOOKUPS),
    "cdm_procedure_occurrence": (
        events.procedure_occurrence,
        "procedure_records",
        *_EVENT_LOOKUPS,
        "source_code_map",
    ),
    "cdm_device_exposure": (
        events.device_exposure,
        "device_records",
        *_EVENT_LOOKUPS,
        "source_code_map",
    ),
    "cdm_measurement": (events.measurement, "measurement_records", *_EVENT_LOOKUPS),
    "cdm_observation": (
        events.observation,
        "observation_records",
        *_EVENT_LOOKUPS,
        "source_code_map",
    ),
    "condition_spans": (periods.condition_spans, "cdm_condition_occurrence"),
    "drug_spans": (periods.drug_spans, "cdm_drug_exposure"),
    "merged_conditions": (periods.merge_conditions, "condition_spans"),
    "merged_drugs": (periods.merge_drugs, "drug_spans", "drug_ingredients"),
    "cdm_condition_era": (periods.condition_era, "merged_conditions"),
    "cdm_drug_era": (periods.drug_era, "merged_drugs"),
}

CLINICAL_TABLES = tuple(f"stg_{file}" for file in CLINICAL_FILES)
STAGING_TABLES = (
    "standard_code_map",
    "source_code_map",
    *(name for name in TABLE_BUILDERS if name.startswith("stg_")),
)
MODEL_TABLES = tuple(name for name in TABLE_BUILDERS if name.startswith(MODEL_PREFIX))

# Model tables with no source data in the raw export.
EMPTY_TABLES = (
    "dose_era",
    "episode",
    "episode_event",
    "fact_relationship",
    "metadata",
    "note",
    "note_nlp",
)

REQUIRED_INPUTS = (*RAW_SCHEMAS, "concept", "concept_relationship")
_OPTIONAL_INPUTS = {"source_to_concept_map", *_HIERARCHY_TABLES}

_EVENT_TABLES = {
    name
    for name, (_, *dependencies) in TABLE_BUILDERS.items()
    if dependencies[0] in _RECORD_SOURCE_FILES
}


def dependents_of(table: str) -> set[str]:
    """Return all tables that depend on `table`, directly or transitively."""
    direct_dependents = {
        name
        for name, (_, *dependencies) in TABLE_BUILDERS.items()
        if table in dependencies
    }
    return direct_dependents.union(*map(dependents_of, direct_dependents))


def _unmapped_concept_columns(*prefixes: str) -> list[str]:
    return literal_columns(**{f"{prefix}_concept_id": UNMAPPED for prefix in prefixes})


# Defaults for schema columns with no source data. Any other column that a builder omits is null.
_DEFAULT_COLUMNS = {
    "cdm_person": _unmapped_concept_columns(
        "gender_source", "race_source", "ethnicity_source"
    ),
    "cdm_visit_occurrence": _unmapped_concept_columns("visit_source"),
    "cdm_visit_detail": _unmapped_concept_columns("visit_detail_source"),
    "cdm_condition_occurrence": _unmapped_concept_columns("condition_status"),
    "cdm_drug_exposure": ["drug_exposure_end_date AS verbatim_end_date"],
    "cdm_procedure_occurrence": _unmapped_concept_columns("modifier"),
    "cdm_observation": [
        *_unmapped_concept_columns("value_as", "qualifier", "unit"),
        "value_as_string AS value_source_value",
    ],
    "cdm_payer_plan_period": _unmapped_concept_columns(
        "payer_source",
        "plan_source",
        "sponsor",
        "sponsor_source",
        "stop_reason",
        "stop_reason_source",
    ),
}


def conform_to_model_schema(table: str, rows: DataFrame) -> DataFrame:
    """Apply column defaults and return all of the model table's columns in schema order."""
    return conform_to_schema(
        rows.selectExpr("*", *_DEFAULT_COLUMNS.get(table, ())), TABLE_SCHEMAS[table]
    )


class ModelBuilder:
    """Builds tables on demand from `TABLE_BUILDERS`, writing those named in `store` to the warehouse.

    Independent inputs are built in parallel, and downstream tables read persisted dependencies from
    storage. Nothing is committed here, so the caller decides when the build becomes visible.
    Tables in `given` are used as is, and `write_model_table` overrides the warehouse's `write` for model tables.
    """

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse | None = None,
        store: Collection[str] = (),
        *,
        given: Mapping[str, DataFrame] | None = None,
        write_model_table: Writer | None = None,
    ):
        self.inputs = inputs
        self.warehouse = warehouse
        self._store = store
        self._given = given or {}
        self._write_model_table = write_model_table or (warehouse and warehouse.write)
        self._steps: dict[str, Future] = {}
        self._lock = threading.Lock()

    def tables(self, *names: str) -> list[DataFrame]:
        """Build the named tables in parallel."""
        return parallel_map(self.table, names)

    def table(self, name: str) -> DataFrame | None:
        """Return an input or derived table, or None for a missing optional input."""
        if name in self._given:
            return self._given[name]
        if name not in TABLE_BUILDERS:
            return (
                self.inputs.optional(name)
                if name in _OPTIONAL_INPUTS
                else self.inputs[name]
            )
        if name in CODE_MAP_SCHEMAS and name in self.inputs:
            return self.inputs[name]
        if name in CLINICAL_TABLES and name in self._store:
            self._once(
                "clinical tables",
                lambda: write_clinical_tables(self.inputs, self.warehouse),
            )
            return self.warehouse.read(name)
        if name in _RECORD_SOURCE_FILES and _EVENT_TABLES.issubset(self._store):
            return gathering.select_records_by_file(
                self._once(EVENT_RECORDS, self._event_records),
                _RECORD_SOURCE_FILES[name],
            )
        return self._once(name, lambda: self._make(name))

    def _make(self, name: str) -> DataFrame:
        build_table, *dependencies = TABLE_BUILDERS[name]
        df = build_table(*self.tables(*dependencies))
        if name not in self._store:
            return df
        if not name.startswith(MODEL_PREFIX):
            return self.warehouse.write(name, df)
        if ORIGIN in df.columns:
            self.warehouse.write(
                f"origins_{name.removeprefix(MODEL_PREFIX)}", get_row_lineage(df)
            )
        return self._write_model_table(name, conform_to_model_schema(name, df))

    def _event_records(self) -> DataFrame:
        """Return all event records with their context, reusing the persisted table if its input files are unchanged."""
        person_ids, encounter_context, *staged_tables = input_tables = self.tables(
            *_CONTEXT_TABLES, *CLINICAL_TABLES, "stg_observations"
        )
        input_files = sorted(file for df in input_tables for file in df.inputFiles())
        fingerprint = hashlib.sha256("\n".join(input_files).encode()).hexdigest()
        if (
            EVENT_RECORDS not in self.warehouse
            or self.warehouse.notes.get(EVENT_RECORDS) != fingerprint
        ):
            gathering.write_event_records(
                self.warehouse,
                gathering.stack_records(*staged_tables),
                person_ids,
                encounter_context,
            )
            self.warehouse.notes[EVENT_RECORDS] = fingerprint
        return self.warehouse.read_blocks(EVENT_RECORDS)

    def _once(
        self, step: str, action: Callable[[], DataFrame | None]
    ) -> DataFrame | None:
        """Run `action` once per step. The first thread runs it; the others block on its result or exception."""
        new_future: Future = Future()
        with self._lock:
            step_future = self._steps.setdefault(step, new_future)
        if step_future is new_future:
            try:
                new_future.set_result(action())
            except BaseException as error:
                new_future.set_exception(error)
        return step_future.result()


def derive_table(inputs: Inputs, name: str) -> DataFrame:
    """Build one table from `TABLE_BUILDERS` without writing to the warehouse."""
    return ModelBuilder(inputs).table(name)


def write_clinical_tables(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write a staging table for each clinical file in a single pass over the unioned records."""
    staged_records = staging.stage_clinical_records(inputs["patient_records"])
    warehouse.write_split(
        staged_records, "concat('stg_', source_file)", CLINICAL_TABLES
    )


def create_partial_builder(inputs: Inputs) -> ModelBuilder:
    """Create a builder for a subset of tables. It persists only the standard code map, which several lookups share."""
    return ModelBuilder(
        inputs,
        Warehouse(inputs.spark, new_scratch_path(inputs.spark)),
        store={"standard_code_map"},
    )


def make_person_bucketed_writer(
    warehouse: Warehouse, num_buckets: int | None
) -> Writer:
    """Return a writer that buckets by `person_id` if it is a bigint and `num_buckets` is set, else writes normally."""

    def write(name: str, rows: DataFrame) -> DataFrame:
        if num_buckets and dict(rows.dtypes).get("person_id") == "bigint":
            return warehouse.write_bucketed(name, rows, "person_id", num_buckets)
        return warehouse.write(name, rows)

    return write


def _write_tables(
    inputs: Inputs,
    warehouse: Warehouse,
    names: Collection[str],
    writer: Writer | None = None,
) -> None:
    with scratch_space(inputs.spark):
        ModelBuilder(inputs, warehouse, store=names, write_model_table=writer).tables(
            *names
        )


def write_staging(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the staging tables and both code maps. Fails fast if a required input is missing."""
    inputs.tables(*REQUIRED_INPUTS)
    _write_tables(inputs, warehouse, STAGING_TABLES)


def write_model(
    inputs: Inputs,
    warehouse: Warehouse,
    source_name: str | None = None,
    release_date: date | None = None,
    writer: Writer | None = None,
) -> None:
    """Write the staging tables, both code maps and all model tables.

    Model tables are written with `writer` if provided. The release date defaults to today.
    """
    inputs.tables(*REQUIRED_INPUTS)
    spark, writer = inputs.spark, writer or warehouse.write
    cdm_source = dimensions.build_cdm_source(
        spark,
        source_name or "Unnamed source",
        release_date or date.today(),
        _get_vocabulary_version(inputs),
    )
    static_tables = {
        name: empty_table(spark, MODEL_SCHEMAS[name]) for name in EMPTY_TABLES
    }
    static_tables["cdm_source"] = conform_to_schema(
        cdm_source, MODEL_SCHEMAS["cdm_source"]
    )
    run_concurrently(
        lambda: _write_tables(
            inputs, warehouse, (*STAGING_TABLES, *MODEL_TABLES), writer
        ),
        lambda: parallel_map(
            lambda name: writer(MODEL_PREFIX + name, static_tables[name]), static_tables
        ),
    )


def _get_vocabulary_version(inputs: Inputs) -> str:
    """Return the vocabulary release version, which the `vocabulary` table stores under the id 'None'."""
    vocabulary_df = inputs.optional("vocabulary")
    version_row = (
        None
        if vocabulary_df is None
        else vocabulary_df.filter("vocabulary_id = 'None'").first()
    )
    return (version_row and version_row.vocabulary_version) or "unknown"
