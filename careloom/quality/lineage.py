"""Reconcile raw rows with a built model and trace violations back to their source rows.

A build with lineage tags every raw row with an origin (source file and row ID). Alongside each model table
it writes `origins_<table>`, which maps each model row to its origin.
"""

from pyspark.sql import DataFrame

from careloom.functions.sql import literal_columns, literal
from careloom.model.build import write_model
from careloom.model.concepts import UNMAPPED
from careloom.model.origins import ORIGIN
from careloom.operators.frames import (
    aggregate,
    create_literal_df,
    aggregate_for_join,
    union_all,
)
from careloom.operators.joins import KeySample, lookup_join, prune_lookup
from careloom.quality import faults
from careloom.quality.dataset import PERSON, VISIT
from careloom.quality.default_rules import EVENT_TABLES
from careloom.quality.violations import get_candidate_visit_bounds
from careloom.runtime import parallel_map, materialize, run_concurrently
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import MODEL_SCHEMAS, MODEL_PREFIX
from careloom.sources.warehouse import Warehouse

# Maps each model table to its raw source files.
LINEAGE_SOURCES = {
    "person": ("patients",),
    "cost": ("encounters",),
    "payer_plan_period": ("payer_transitions",),
    "condition_occurrence": ("conditions",),
    "drug_exposure": ("medications", "immunizations"),
    "procedure_occurrence": ("procedures",),
    "device_exposure": ("devices",),
    "measurement": ("observations", "procedures"),
    "observation": ("observations", "conditions", "allergies"),
}
_TRACED_TABLES = ("patients", "encounters", "observations", "patient_records")


def write_model_with_lineage(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the raw rows with their origins as `raw_<table>`, then the model with its origin tables."""

    def with_origin(name: str, df: DataFrame) -> DataFrame:
        file_expr = "source_file" if "source_file" in df.columns else literal(name)
        origin_expr = f"struct({file_expr} AS file, monotonically_increasing_id() AS number) AS {ORIGIN}"
        return df.drop(ORIGIN).selectExpr("*", origin_expr)

    raw_tables = inputs.tables(*_TRACED_TABLES)
    stored_tables = warehouse.write_all(
        {f"raw_{name}": with_origin(name, df) for name, df in raw_tables.items()}
    )
    write_model(
        inputs.replacing(dict(zip(raw_tables, stored_tables.values()))), warehouse
    )


def reconcile_row_counts(warehouse: Warehouse) -> DataFrame:
    """Reconcile input and output row counts for each raw file and the model tables it feeds."""

    def count_rows_per_origin(table: str) -> DataFrame:
        event_count_exprs = (
            f"count_if(concept_id = {UNMAPPED})",
            "count_if(visit_occurrence_id IS NULL)",
        )
        unmapped_expr, without_visit_expr = (
            event_count_exprs if table in EVENT_TABLES else ("max(0L)", "max(0L)")
        )
        return aggregate(
            warehouse.read(f"origins_{table}"),
            [f"{ORIGIN}.file AS source", f"{ORIGIN}.number"],
            "count(*) AS given",
            f"{unmapped_expr} AS unmapped",
            f"{without_visit_expr} AS without_visit",
        ).selectExpr("*", *literal_columns(table_name=table))

    output_counts = aggregate(
        union_all(map(count_rows_per_origin, LINEAGE_SOURCES)),
        ["source", "table_name"],
        "count(*) AS used_rows",
        "count_if(given > 1) AS multiplied_rows",
        "sum(given) AS model_rows",
        "sum(unmapped) AS unmapped",
        "sum(without_visit) AS without_visit",
    )
    source_files = union_all(
        warehouse.read(f"raw_{name}").selectExpr(f"{ORIGIN}.file AS source")
        for name in _TRACED_TABLES
    )
    lineage_edges = create_literal_df(
        warehouse.spark,
        (
            (source, table, table in EVENT_TABLES)
            for table, sources in LINEAGE_SOURCES.items()
            for source in sources
        ),
        {"source": "string", "table_name": "string", "has_events": "boolean"},
    )
    input_counts = lineage_edges.join(
        aggregate(source_files, ["source"], "count(*) AS raw_rows"), "source", "left"
    )
    return (
        input_counts.join(output_counts, ["source", "table_name"], "left")
        .fillna(0)
        .selectExpr(
            "source",
            "table_name",
            "raw_rows",
            "raw_rows - used_rows AS dropped_rows",
            "multiplied_rows",
            "model_rows",
            "IF(has_events, unmapped, NULL) AS unmapped_rows",
            "IF(has_events, without_visit, NULL) AS rows_without_visit",
        )
    )


def trace_violations_to_source(warehouse: Warehouse, concept: DataFrame) -> DataFrame:
    """Return one row per stored event row and violated check, joined to its raw source values."""
    date_cols = {
        table: [name for name in MODEL_SCHEMAS[table] if name.endswith("_date")]
        for table in EVENT_TABLES
    }
    event_starts = union_all(
        warehouse.read(MODEL_PREFIX + table).selectExpr(
            "visit_occurrence_id", f"{start} AS event_date"
        )
        for table, (start, *_) in date_cols.items()
    )
    births, visit_bounds = run_concurrently(
        lambda: materialize(
            aggregate_for_join(
                warehouse.read(PERSON), ["person_id"], "max(birth_datetime) AS born"
            )
        ),
        lambda: materialize(
            get_candidate_visit_bounds(
                event_starts, "event_date", warehouse.read(VISIT)
            )
        ),
    )
    concept_flags = concept.selectExpr(
        "concept_id AS main_concept", "concept_id", "standard_concept", "invalid_reason"
    )

    def find_table_violations(table: str) -> DataFrame:
        start, end, *_ = *date_cols[table], "CAST(NULL AS DATE)"
        main_concept_expr = f"{EVENT_TABLES[table].concept} AS main_concept"
        events = warehouse.read(MODEL_PREFIX + table).selectExpr("*", main_concept_expr)
        lookups = {
            "person_id": births,
            "visit_occurrence_id": visit_bounds,
            "main_concept": prune_lookup(concept_flags, events.select("main_concept")),
        }
        sample = KeySample(events, *lookups)
        for join_key, lookup in lookups.items():
            events = lookup_join(events, lookup, [join_key], "left", sample=sample)
        checks = {
            "isRequired": f"{start} IS NULL",
            "plausibleStartBeforeEnd": faults.later_than_expr(start, end),
            "plausibleAfterBirth": faults.later_than_expr("born", start),
            "withinVisitDates": faults.outside_period_expr(
                start, "visit_start_date", "visit_end_date"
            ),
            "isStandardValidConcept": f"{faults.concept_violation_expr('main_concept')} IS NOT NULL",
        }
        violation_exprs = ", ".join(
            f"IF({condition}, '{check}', NULL)" for check, condition in checks.items()
        )
        check_name_expr = (
            f"explode(array_compact(array({violation_exprs}))) AS check_name"
        )
        violations = events.selectExpr(
            *literal_columns(table_name=table), check_name_expr, f"{table}_id AS row_id"
        )
        return materialize(violations).join(
            warehouse.read(f"origins_{table}").select("row_id", ORIGIN), "row_id"
        )

    raw_events = union_all(
        warehouse.read(f"raw_{table}").selectExpr(
            ORIGIN,
            f"{ORIGIN}.file AS raw_file",
            "patient AS raw_patient",
            "encounter AS raw_encounter",
            f"{timestamp_col} AS raw_start",
            "code AS raw_code",
            "description AS raw_description",
            "received_on",
        )
        for table, timestamp_col in (
            ("observations", "observation_ts"),
            ("patient_records", "start_ts"),
        )
    )
    return materialize(
        union_all(parallel_map(find_table_violations, EVENT_TABLES))
    ).join(raw_events, ORIGIN)
