"""Default data quality rules, derived from the declared schemas and the model's naming conventions."""

import re
from collections.abc import Collection, Iterable, Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.frames import create_literal_df
from careloom.quality.catalog import CHECKS
from careloom.sources.schemas import (
    MODEL_SCHEMAS,
    MODEL_PREFIX,
    RULES_SCHEMA,
    VOCABULARY_SCHEMAS,
)


class EventColumns(NamedTuple):
    """Names of an event table's concept, start date and source value columns."""

    concept: str
    first_date: str
    source_value: str


EVENT_TABLES = {
    "condition_occurrence": EventColumns(
        "condition_concept_id", "condition_start_date", "condition_source_value"
    ),
    "drug_exposure": EventColumns(
        "drug_concept_id", "drug_exposure_start_date", "drug_source_value"
    ),
    "procedure_occurrence": EventColumns(
        "procedure_concept_id", "procedure_date", "procedure_source_value"
    ),
    "device_exposure": EventColumns(
        "device_concept_id", "device_exposure_start_date", "device_source_value"
    ),
    "measurement": EventColumns(
        "measurement_concept_id", "measurement_date", "measurement_source_value"
    ),
    "observation": EventColumns(
        "observation_concept_id", "observation_date", "observation_source_value"
    ),
}

# Required columns in addition to the primary key, person_id, the type concept, and
# an event table's concept and start date.
_EXTRA_REQUIRED_COLUMNS = {
    "person": "gender_concept_id year_of_birth race_concept_id ethnicity_concept_id",
    "observation_period": "observation_period_start_date observation_period_end_date",
    "visit_occurrence": "visit_concept_id visit_start_date visit_end_date",
    "visit_detail": "visit_detail_concept_id visit_detail_start_date visit_detail_end_date visit_occurrence_id",
    "drug_exposure": "drug_exposure_end_date",
    "death": "death_date",
    "payer_plan_period": "payer_plan_period_start_date payer_plan_period_end_date",
    "cost": "cost_event_id cost_domain_id",
    "condition_era": "condition_concept_id condition_era_start_date condition_era_end_date",
    "drug_era": "drug_concept_id drug_era_start_date drug_era_end_date",
    "cdm_source": """cdm_source_name cdm_source_abbreviation cdm_holder source_release_date cdm_release_date
        vocabulary_version cdm_version_concept_id""",
    "episode": "episode_concept_id episode_start_date episode_object_concept_id",
    "metadata": "metadata_concept_id name",
    "note": "note_date note_class_concept_id note_text encoding_concept_id language_concept_id",
    "note_nlp": "note_id lexical_variant nlp_date",
    "cohort_definition": "cohort_definition_name subject_concept_id",
    "specimen": "specimen_concept_id specimen_date",
    "drug_strength": "drug_concept_id ingredient_concept_id valid_start_date valid_end_date",
}
# Every column in these tables is required, except those in _OPTIONAL_COLUMNS.
_FULLY_REQUIRED_TABLES = {
    "dose_era",
    "episode_event",
    "fact_relationship",
    "cohort",
    *VOCABULARY_SCHEMAS,
} - {"drug_strength"}
_OPTIONAL_COLUMNS = {
    "death_type_concept_id",
    "standard_concept",
    "invalid_reason",
    "source_code_description",
    "vocabulary_reference",
    "vocabulary_version",
}

# Expected domain of each concept column, keyed by the prefix before `_concept_id`.
_DOMAINS = {
    "gender": "Gender",
    "race": "Race",
    "ethnicity": "Ethnicity",
    "country": "Geography",
    "visit": "Visit",
    "visit_detail": "Visit",
    "admitted_from": "Visit",
    "discharged_to": "Visit",
    "condition": "Condition",
    "condition_status": "Condition Status",
    "drug": "Drug",
    "route": "Route",
    "procedure": "Procedure",
    "device": "Device",
    "measurement": "Measurement",
    "operator": "Meas Value Operator",
    "unit": "Unit",
    "episode": "Episode",
    "episode_event_field": "Metadata",
    "cdm_version": "Metadata",
}
# Columns ending in `_type_concept_id` hold type concepts, except these.
_OTHER_TYPES = {"cost_type", "metadata_type", "definition_type"}
# Columns that allow non-standard concepts, in addition to source concept columns.
_MAY_BE_NON_STANDARD = set(
    "value_as currency revenue_code drg payer plan sponsor stop_reason episode_object metadata metadata_type".split()
)
# Columns that may be left unmapped, in addition to `*_field_concept_id` columns.
_MAY_BE_UNMAPPED = set(
    """operator qualifier cdm_version episode_type note_type note_class note_nlp encoding language section
    definition_type subject anatomic_site disease_status target""".split()
)
_ROLE_PREFIX_PATTERN = re.compile(r"^(preceding|parent|target|cost)_(?=\w+_id)")

# Plausible (min, max) of numeric columns, e.g. valid calendar and coordinate ranges, or up to a year's supply.
_NUMBER_BOUNDS = {
    "month_of_birth": (1, 12),
    "day_of_birth": (1, 31),
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "days_supply": (0, 366),
    "quantity": (0, None),
    "refills": (0, None),
    "gap_days": (0, None),
    "dose_value": (0, None),
    "condition_occurrence_count": (1, None),
    "drug_exposure_count": (1, None),
}
_EARLIEST_BIRTH_YEAR = 1850
# Source systems use 1900-01-01 as a sentinel for unknown dates, so valid care dates must be later.
_EARLIEST_CARE = date(1900, 1, 2)

BLOCKING_CHECKS = ("cdmTable", "cdmField")

_TABLE_SCHEMAS = {**MODEL_SCHEMAS, **VOCABULARY_SCHEMAS}

RuleSpec = tuple[str, str | None, dict]


def build_default_rules(
    spark: SparkSession,
    tables: Iterable[str],
    first_id: int = 1,
    *,
    absent: Collection[str] = (),
    blocking: Collection[str] = BLOCKING_CHECKS,
    as_of: date | None = None,
) -> DataFrame:
    """Build the default rules for the given stored table names. Tables in `absent` get only an existence check.

    Only the `blocking` checks can block a promotion. `as_of` is the latest allowed start date and defaults to today.
    """
    if unknown_checks := [check for check in blocking if check not in CHECKS]:
        raise ValueError(f"Unknown check {', '.join(unknown_checks)}.")
    rules = []
    for stored_name in tables:
        rule_specs = _table_rules(
            stored_name.removeprefix(MODEL_PREFIX), as_of or date.today()
        )
        for check, field, parameters in (
            [next(rule_specs)] if stored_name in absent else rule_specs
        ):
            check_definition = CHECKS[check]
            rule = {
                "rule_id": first_id + len(rules),
                "check_name": check,
                "check_level": check_definition.level,
                "severity": check_definition.severity,
                "category": check_definition.category,
                "table_name": stored_name,
                "field_name": field,
                "threshold": 0.0,
                "blocking": check in blocking,
                "description": check_definition.violation,
                **parameters,
            }
            rules.append([rule.get(column) for column in RULES_SCHEMA])
    return create_literal_df(spark, rules, RULES_SCHEMA)


def get_stored_name(table: str) -> str:
    """Return the name used for a model or vocabulary table in storage and in rules."""
    return MODEL_PREFIX + table if table in MODEL_SCHEMAS else table


def is_required(table: str, column: str) -> bool:
    """Return whether the model requires the column to be non-null."""
    required_columns = (
        f"{table}_id",
        "person_id",
        *EVENT_TABLES.get(table, ())[:2],
        *_EXTRA_REQUIRED_COLUMNS.get(table, "").split(),
    )
    required_by_convention = table in _FULLY_REQUIRED_TABLES or column.endswith(
        "_type_concept_id"
    )
    return column in required_columns or (
        required_by_convention and column not in _OPTIONAL_COLUMNS
    )


def get_parent_table(table: str, column: str) -> str | None:
    """Return the table a foreign key references, or None: `x_id` references `x`, ignoring any role prefix."""
    if column == f"{table}_id" or not re.search(r"_id(_[12])?$", column):
        return None
    if "concept_id" in column:
        return "concept"
    parent_table = _ROLE_PREFIX_PATTERN.sub("", column).removesuffix("_id")
    return parent_table if parent_table in _TABLE_SCHEMAS else None


def get_end_column(table: str, column: str) -> str | None:
    """Return the matching end column if `column` is the start of a period, otherwise None."""
    end_column = re.sub(r"(_start)?_(date|datetime)$", r"_end_\2", column)
    return (
        end_column
        if end_column != column and end_column in _TABLE_SCHEMAS[table]
        else None
    )


def _table_rules(table: str, as_of: date) -> Iterator[RuleSpec]:
    schema = _TABLE_SCHEMAS[table]
    yield "cdmTable", None, {}
    if "person_id" in schema and table != "person":
        yield "measurePersonCompleteness", "person_id", {}
    if table == "observation_period":
        yield "measurePeriodOverlap", f"{table}_start_date", {
            "other_field": f"{table}_end_date"
        }
    if table == "condition_era":
        yield "measureConditionEraCompleteness", "person_id", {}
    if table == "drug_exposure":
        yield "plausibleStartBeforeEnd", "drug_exposure_start_date", {
            "other_field": "verbatim_end_date"
        }
    if table in ("drug_era", "dose_era"):
        yield "fkClass", "drug_concept_id", {"expected": "Ingredient"}
    if table == "cohort_definition":
        yield "isForeignKey", f"{table}_id", {
            "other_table": get_stored_name("cohort"),
            "other_field": f"{table}_id",
        }
    if table in EVENT_TABLES:
        concept_column, start_date_column, source_value_column = EVENT_TABLES[table]
        yield "withinVisitDates", start_date_column, {}
        yield "sourceValueCompleteness", source_value_column, {
            "other_field": concept_column
        }
        yield "mappedProportion", concept_column, {}
    for column, sql_type in schema.items():
        yield from _column_rules(table, column, sql_type)
        yield from _bound_rules(table, column, as_of)
        if get_parent_table(table, column) == "concept":
            yield from _concept_rules(table, column)
        if sql_type in ("date", "timestamp_ntz"):
            yield from _date_rules(table, column)


def _column_rules(table: str, column: str, sql_type: str) -> Iterator[RuleSpec]:
    required = is_required(table, column)
    yield "cdmField", column, {}
    yield "measureValueCompleteness", column, {"threshold": 0.0 if required else 1.0}
    if sql_type in ("int", "bigint"):
        yield "cdmDatatype", column, {}
    if required:
        yield "isRequired", column, {}
    if column == f"{table}_id":
        yield "isPrimaryKey", column, {}
    if parent_table := get_parent_table(table, column):
        yield "isForeignKey", column, {
            "other_table": get_stored_name(parent_table),
            "other_field": f"{parent_table}_id",
        }


def _bound_rules(table: str, column: str, as_of: date) -> Iterator[RuleSpec]:
    if column == "year_of_birth":
        bounds = _EARLIEST_BIRTH_YEAR, as_of.year
    elif column.endswith("_date") and "person_id" in _TABLE_SCHEMAS[table]:
        bounds = _EARLIEST_CARE, None if column.endswith("_end_date") else as_of
    else:
        bounds = _NUMBER_BOUNDS.get(column, ())
    for check, bound in zip(("plausibleValueLow", "plausibleValueHigh"), bounds):
        if bound is not None:
            yield check, column, (
                {"bound_date": bound}
                if isinstance(bound, date)
                else {"bound": float(bound)}
            )


def _concept_rules(table: str, column: str) -> Iterator[RuleSpec]:
    prefix = column.partition("_concept_id")[0]
    if table in VOCABULARY_SCHEMAS and prefix not in ("drug", "target"):
        return
    if domain := (
        "Type Concept"
        if prefix.endswith("_type") and prefix not in _OTHER_TYPES
        else _DOMAINS.get(prefix)
    ):
        yield "fkDomain", column, {"expected": domain}
    if prefix.endswith("_source"):
        yield "sourceConceptRecordCompleteness", column, {}
    if (
        table == "drug_strength"
        or prefix.endswith("_source")
        or prefix in _MAY_BE_NON_STANDARD
    ):
        return
    if table != "fact_relationship":
        yield "isStandardValidConcept", column, {}
    if not prefix.endswith("_field") and prefix not in _MAY_BE_UNMAPPED:
        yield "standardConceptRecordCompleteness", column, {}


def _date_rules(table: str, column: str) -> Iterator[RuleSpec]:
    if end_column := get_end_column(table, column):
        yield "plausibleStartBeforeEnd", column, {"other_field": end_column}
    if "person_id" in _TABLE_SCHEMAS[table] and table != "person":
        yield "plausibleAfterBirth", column, {}
        yield "plausibleBeforeDeath", column, {}
