"""Jobs that list the rows that fail a given type of check, so that they can be corrected.

`tables` selects the model tables to check. If it is empty, all model tables in the input are checked.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from careloom.model import staging, visits
from careloom.model.concepts import UNMAPPED
from careloom.operators.bitmaps import find_rows_with_missing_ids
from careloom.operators.copies import join_where
from careloom.operators.frames import aggregate, create_literal_df, union_all
from careloom.operators.graphs import follow_chains
from careloom.operators.intervals import find_overlapping_pairs
from careloom.quality import concept_rules, faults, violations
from careloom.quality.dataset import (
    CONDITION,
    MEASUREMENT,
    NUMERIC_TYPES,
    PERSON,
    TEMPORAL_TYPES,
    VISIT,
    Dataset,
)
from careloom.quality.default_rules import (
    EVENT_TABLES,
    get_end_column,
    is_required,
    get_parent_table,
    get_stored_name,
)
from careloom.quality.field_measures import compute_era_difference
from careloom.quality.suite import list_misordered_dates
from careloom.runtime import materialize, tidy
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import (
    CORE_TABLES,
    MODEL_SCHEMAS,
    MODEL_PREFIX,
    parse_schema,
    empty_table,
)

# Concept columns that should be populated in every row, mapped to their required domain.
MAIN_CONCEPTS = {
    PERSON: {
        "gender_concept_id": "Gender",
        "race_concept_id": "Race",
        "ethnicity_concept_id": "Ethnicity",
    },
    VISIT: {"visit_concept_id": "Visit", "visit_type_concept_id": "Type Concept"},
    CONDITION: {
        "condition_concept_id": "Condition",
        "condition_type_concept_id": "Type Concept",
    },
    "cdm_drug_exposure": {
        "drug_concept_id": "Drug",
        "drug_type_concept_id": "Type Concept",
    },
    "cdm_procedure_occurrence": {
        "procedure_concept_id": "Procedure",
        "procedure_type_concept_id": "Type Concept",
    },
    "cdm_device_exposure": {
        "device_concept_id": "Device",
        "device_type_concept_id": "Type Concept",
    },
    MEASUREMENT: {
        "measurement_concept_id": "Measurement",
        "measurement_type_concept_id": "Type Concept",
        "unit_concept_id": "Unit",
    },
}

_WRONG_CLASS_SCHEMA = parse_schema(
    "rule_id table_name field_name row_id concept_id concept_name expected_class actual_class"
)
_OUT_OF_BOUNDS_SCHEMA = parse_schema(
    "table_name field_name row_id side number_value:double date_value:date"
)


def _describe_columns(
    tables: Mapping[str, DataFrame], get_metadata: Callable[[str, str], object]
) -> dict[str, dict]:
    """Return `get_metadata(table, column)` by table and column, omitting falsy results and tables with no results."""
    metadata_by_table = {
        name: {
            column: value
            for column in df.columns
            if (value := get_metadata(name.removeprefix(MODEL_PREFIX), column))
        }
        for name, df in tables.items()
    }
    return {name: metadata for name, metadata in metadata_by_table.items() if metadata}


def _get_person_linked_tables(model: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the tables with a `person_id` column, excluding the person table itself."""
    return {
        name: df
        for name, df in model.items()
        if "person_id" in df.columns and name != PERSON
    }


def _get_main_concept_columns(tables: Mapping[str, DataFrame]) -> dict[str, dict]:
    return _describe_columns(
        tables,
        lambda table, column: MAIN_CONCEPTS.get(get_stored_name(table), {}).get(column),
    )


def check_required(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """List the rows with a missing value in a required column."""
    inputs = Inputs(spark, source, dialect=dialect)
    model = {name: inputs.as_delivered(name) for name in inputs.model(tables)}
    return violations.find_missing_values(model, _describe_columns(model, is_required))


@tidy
def check_primary_keys(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """List the duplicate primary keys, distinguishing exact duplicates from conflicting rows."""
    model = Inputs(spark, source, dialect=dialect).model(tables)
    primary_keys = _describe_columns(
        model, lambda table, column: column == f"{table}_id"
    )
    return violations.find_duplicate_keys({name: model[name] for name in primary_keys})


@tidy
def check_foreign_keys(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """List the rows with an orphaned foreign key to the concept table or to another input table."""
    inputs = Inputs(spark, source, vocabulary, dialect=dialect)
    model = inputs.model(tables)
    parent_tables = model | inputs.tables("concept")

    def resolve_parent_table(table: str, column: str) -> str | None:
        parent_table = get_stored_name(get_parent_table(table, column))
        return parent_table if parent_table in parent_tables else None

    return violations.find_orphan_keys(
        parent_tables, _describe_columns(model, resolve_parent_table)
    )


@tidy
def check_concept_domain(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """List the rows whose concept is not in the domain required for its field."""
    inputs = Inputs(spark, source, vocabulary, dialect=dialect)
    model = inputs.model(tables)
    domains = _get_main_concept_columns(model)
    expected_rows = [
        (table, *entry)
        for table, column_domains in domains.items()
        for entry in column_domains.items()
    ]
    expected_df = create_literal_df(
        spark, expected_rows, parse_schema("table_name field_name expected")
    )
    mismatched_df = violations.find_mismatched_concepts(
        model, domains, expected_df, inputs["concept"], "domain_id"
    )
    return mismatched_df.withColumnsRenamed(
        {"expected": "expected_domain", "actual": "actual_domain"}
    )


@tidy
def check_concept_class(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    rules: str | None = None,
    tables: Sequence[str] = (),
    dialect: str = "csv",
) -> DataFrame:
    """List the mapped rows whose concept class doesn't match a stored rule, once per violated rule."""
    inputs = Inputs(spark, source, vocabulary, rules, dialect=dialect)
    dataset = Dataset(inputs.model(tables))
    field_key = ("table_name", "field_name")
    class_rules_df = (
        inputs["check_rules"]
        .filter("check_name = 'fkClass'")
        .select("rule_id", *field_key, "expected")
    )
    fields_by_table = defaultdict(list)
    for table, field in class_rules_df.select(*field_key).distinct().collect():
        if dataset.type_of(table, field) in NUMERIC_TYPES:
            fields_by_table[table].append(field)
    if not fields_by_table:
        return empty_table(spark, _WRONG_CLASS_SCHEMA)
    mismatched_df = violations.find_mismatched_concepts(
        dataset.tables,
        fields_by_table,
        class_rules_df,
        inputs["concept"],
        "concept_class_id",
    )
    return mismatched_df.filter(f"concept_id != {UNMAPPED}").withColumnsRenamed(
        {"expected": "expected_class", "actual": "actual_class"}
    )


@tidy
def check_standard_valid(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    unflagged_passes: bool = False,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """List the rows whose concept is unknown, non-standard or no longer valid."""
    inputs = Inputs(spark, source, vocabulary, dialect=dialect)
    model = inputs.model(tables)
    return violations.find_non_standard_concepts(
        model, _get_main_concept_columns(model), inputs["concept"], unflagged_passes
    )


def check_unmapped_concepts(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = (),
    dialect: str = "csv",
) -> DataFrame:
    """List the rows whose standard or source concept is 0, with the source value that failed to map."""
    model = Inputs(spark, source, dialect=dialect).model(tables)

    def resolve_source_value_column(table: str, column: str) -> str | None:
        name = (
            column.removesuffix("_concept_id").removesuffix("_source") + "_source_value"
        )
        return (
            name
            if column.endswith("_concept_id")
            and name in model[get_stored_name(table)].columns
            else None
        )

    return violations.find_unmapped_concepts(
        model, _describe_columns(model, resolve_source_value_column)
    )


def check_person_completeness(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """For each input table, list the persons who have no rows in it."""
    inputs = Inputs(spark, source, dialect=dialect)
    missing_df = violations.find_persons_without_records(
        inputs[PERSON], _get_person_linked_tables(inputs.model(tables))
    )
    return missing_df.selectExpr("table_name", "person_id", "person_source_value")


@tidy
def check_era_completeness(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """List the persons who have a mapped condition but no condition era, with their mapped row and concept counts."""
    dataset = Dataset(
        Inputs(spark, source, dialect=dialect).tables(CONDITION, "cdm_condition_era")
    )
    conditions_df, missing_ids_df = compute_era_difference(
        dataset, "cdm_condition_era", "person_id"
    )
    count_exprs = (
        "count(*) AS condition_rows",
        "count(DISTINCT condition_concept_id) AS concepts",
    )
    return aggregate(
        find_rows_with_missing_ids(conditions_df, materialize(missing_ids_df)),
        ["value AS person_id"],
        *count_exprs,
    )


def check_start_before_end(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """List the rows whose end date precedes their start date."""
    model = _get_person_linked_tables(
        Inputs(spark, source, dialect=dialect).model(tables)
    )

    def resolve_end_column(table: str, column: str) -> str | None:
        end_column = get_end_column(table, column)
        return (
            end_column if end_column in model[get_stored_name(table)].columns else None
        )

    return violations.find_reversed_periods(
        model, _describe_columns(model, resolve_end_column)
    )


def check_field_bounds(
    spark: SparkSession,
    source: str,
    *,
    rules: str | None = None,
    tables: Sequence[str] = (),
    dialect: str = "csv",
) -> DataFrame:
    """List the numeric and date values outside the strictest bounds that the stored rules set for their field."""
    inputs = Inputs(spark, source, rules=rules, dialect=dialect)
    dataset = Dataset(inputs.model(tables))
    bounds_df = aggregate(
        inputs["check_rules"].filter(
            "check_name IN ('plausibleValueLow', 'plausibleValueHigh')"
        ),
        ["table_name", "field_name"],
        *(
            f"array(max({bound}) FILTER (WHERE check_name = 'plausibleValueLow'),"
            f" min({bound}) FILTER (WHERE check_name = 'plausibleValueHigh'))"
            for bound in ("bound", "bound_date")
        ),
    )
    bounds = defaultdict(dict)
    for table, field, numeric_bounds, date_bounds in bounds_df.collect():
        dtype = dataset.type_of(table, field)
        field_bounds = (
            numeric_bounds
            if dtype in NUMERIC_TYPES
            else date_bounds if dtype in TEMPORAL_TYPES else []
        )
        if any(bound is not None for bound in field_bounds):
            bounds[table][field] = field_bounds
    return (
        violations.find_out_of_bounds(dataset.tables, bounds)
        if bounds
        else empty_table(spark, _OUT_OF_BOUNDS_SCHEMA)
    )


@tidy
def check_lifetime_dates(
    spark: SparkSession,
    source: str,
    *,
    rules: str | None = None,
    tables: Sequence[str] = (),
    dialect: str = "csv",
) -> DataFrame:
    """List the rows that violate a death or date-order rule in `lifetime_rules`, with the conflicting date."""
    inputs = Inputs(spark, source, rules=rules, dialect=dialect)
    return list_misordered_dates(Dataset.read(inputs, tables), inputs["lifetime_rules"])


@tidy
def check_after_birth(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """List the dates that precede the person's birth date."""
    inputs = Inputs(spark, source, dialect=dialect)
    model = _get_person_linked_tables(inputs.model(tables))
    date_columns = _describe_columns(
        model, lambda _, column: column.endswith(("_date", "_datetime"))
    )
    return violations.find_dates_before_birth(model, date_columns, inputs[PERSON])


@tidy
def check_before_death(
    spark: SparkSession,
    source: str,
    *,
    grace_days: int = faults.DEATH_GRACE_DAYS,
    dialect: str = "csv",
) -> DataFrame:
    """List the clinical events in a raw export dated more than `grace_days` after a certified death."""
    inputs = Inputs(spark, source, dialect=dialect)
    events_df = union_all(
        inputs[table].selectExpr(
            f"{source_expr} AS source",
            "patient",
            "code",
            f"{timestamp_column} AS event_ts",
        )
        for table, source_expr, timestamp_column in (
            ("encounters", "'encounters'", "start_ts"),
            ("observations", "'observations'", "observation_ts"),
            ("patient_records", "source_file", "start_ts"),
        )
    )
    certifications_df = visits.filter_death_certifications(
        staging.stage_encounters(inputs["encounters"])
    )
    deaths_df = certifications_df.selectExpr(
        "patient_id AS patient", "start_date AS death_date"
    )
    return violations.find_events_after_death(
        events_df, "event_ts", deaths_df, "patient", grace_days
    )


@tidy
def check_within_visit(
    spark: SparkSession,
    source: str,
    *,
    slack_days: int = faults.VISIT_SLACK_DAYS,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """List the events dated outside their visit's date range, allowing a tolerance of `slack_days`."""
    inputs = Inputs(spark, source, dialect=dialect)
    model = inputs.model(tables)
    start_columns = {
        get_stored_name(table): event.first_date
        for table, event in EVENT_TABLES.items()
    }
    date_columns = {
        table: column for table, column in start_columns.items() if table in model
    }
    return violations.outside_visit(model, date_columns, inputs[VISIT], slack_days)


@tidy
def check_overlapping_periods(
    spark: SparkSession,
    source: str,
    *,
    table: str = "visit_occurrence",
    dialect: str = "csv",
) -> DataFrame:
    """List each person's pairs of periods in `table` (visits by default) that overlap by at least one day."""
    start_column = next(
        column for column in MODEL_SCHEMAS[table] if column.endswith("_start_date")
    )
    periods_df = Inputs(spark, source, dialect=dialect)[get_stored_name(table)]
    return find_overlapping_pairs(
        periods_df,
        "person_id",
        f"{table}_id",
        start_column,
        get_end_column(table, start_column),
    )


@tidy
def visit_chains(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Traverse each visit's preceding-visit links back to the first visit, detecting broken links and cycles."""
    visits_df = Inputs(spark, source, dialect=dialect)[VISIT].filter(
        "visit_occurrence_id IS NOT NULL"
    )
    edges_df = aggregate(
        visits_df,
        ["visit_occurrence_id AS node"],
        "min(preceding_visit_occurrence_id) AS link",
    )
    return follow_chains(edges_df).toDF(
        "visit_occurrence_id", "outcome", "first_visit_id", "depth"
    )


def check_datatypes(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """List the strings that can't be cast to their declared type, which a permissive load would convert to null."""
    inputs = Inputs(spark, source, dialect=dialect)
    tables = inputs.tables("patients", "observations") | {
        MEASUREMENT: inputs.as_delivered(MEASUREMENT)
    }
    tables["observations"] = tables["observations"].filter(
        "lower(trim(value_type)) = 'numeric'"
    )
    numeric_columns = (
        "lat",
        "lon",
        "healthcare_expenses",
        "healthcare_coverage",
        "income",
    )
    expected_types = {
        "patients": {
            "birthdate": "date",
            "deathdate": "date",
            **dict.fromkeys(numeric_columns, "number"),
        },
        "observations": {"value_text": "number"},
        MEASUREMENT: {"provider_id": "integer"},
    }
    return violations.find_type_mismatches(tables, expected_types)


@tidy
def check_gender(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    rules: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """List the gender-specific conditions, matched by concept or ancestor, recorded for a person of another gender."""
    inputs = Inputs(spark, source, vocabulary, rules, dialect=dialect)
    dataset = Dataset(inputs.tables(CONDITION, PERSON), inputs.vocabulary())
    output_columns = (
        "rule_id",
        "condition_occurrence_id",
        "person_id",
        "condition_concept_id",
        "expected_gender",
    )
    evaluated_df = concept_rules.genders(
        dataset, inputs["check_rules"], CONDITION, "condition_concept_id"
    )
    violations_df = evaluated_df.filter("violated").selectExpr(*output_columns)
    genders_df = inputs[PERSON].selectExpr(
        "person_id", "gender_concept_id AS actual_gender"
    )
    mismatched_df = join_where(
        violations_df, genders_df, "person_id", "actual_gender != expected_gender"
    )
    return mismatched_df.selectExpr(*output_columns, "actual_gender")


def _find_invalid_measurements(inputs: Inputs, scope: concept_rules.Scope) -> DataFrame:
    dataset = Dataset(inputs.tables(MEASUREMENT))
    return scope(
        dataset, inputs["check_rules"], MEASUREMENT, "measurement_concept_id"
    ).filter("violated")


def check_units(
    spark: SparkSession, source: str, *, rules: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """List the measurements whose unit isn't allowed for their measurement concept."""
    return _find_invalid_measurements(
        Inputs(spark, source, rules=rules, dialect=dialect), concept_rules.units
    ).selectExpr(
        "rule_id",
        "measurement_id",
        "person_id",
        "measurement_concept_id",
        "unit_concept_id",
        "unit_source_value",
    )


def check_value_ranges(
    spark: SparkSession, source: str, *, rules: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """List the measurements whose value is outside the plausible range for their concept and unit."""
    inputs = Inputs(spark, source, rules=rules, dialect=dialect)
    return _find_invalid_measurements(inputs, concept_rules.value_ranges).selectExpr(
        "rule_id",
        "side",
        "measurement_id",
        "measurement_concept_id",
        "unit_concept_id",
        "value_as_number",
        "bound",
    )


@tidy
def check_prevalence(
    spark: SparkSession, source: str, *, rules: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Compare each monitored condition's share of all condition rows with its threshold."""
    inputs = Inputs(spark, source, rules=rules, dialect=dialect)
    dataset = Dataset(inputs.tables(CONDITION))
    return concept_rules.compute_prevalences(
        dataset, inputs["check_rules"], CONDITION, "condition_concept_id"
    )


def check_repeated_concepts(
    spark: SparkSession, source: str, *, rules: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """List the persons with multiple condition or visit records for a concept that should occur only once."""
    inputs = Inputs(spark, source, rules=rules, dialect=dialect)
    dataset = Dataset(inputs.tables(CONDITION, VISIT))
    return union_all(
        concept_rules.repeats(dataset, inputs["check_rules"], table, field)
        .filter("violated")
        .selectExpr(
            "rule_id",
            "person_id",
            f"'{table}' AS table_name",
            "concept_id",
            "record_count",
        )
        for table, field in (
            (CONDITION, "condition_concept_id"),
            (VISIT, "visit_concept_id"),
        )
    )
