"""The catalog of check types that rules can reference, and rule selection for a run."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from careloom.functions.sql import is_in

SEVERITIES = ("fatal", "convention", "characterization")
LEVELS = ("TABLE", "FIELD", "CONCEPT")
CATEGORIES = ("conformance", "completeness", "plausibility")


class Check(NamedTuple):
    """Metadata for a check type. Categories follow Kahn et al., eGEMs 2016."""

    severity: str
    level: str
    category: str
    violation: str


def _build_checks(severity: str, **checks: tuple[str, str, str]) -> dict[str, Check]:
    return {name: Check(severity, *details) for name, details in checks.items()}


CHECKS = {
    **_build_checks(
        "fatal",
        cdmTable=("TABLE", "conformance", "The table is missing."),
        cdmField=("FIELD", "conformance", "The column is missing."),
        cdmDatatype=(
            "FIELD",
            "conformance",
            "A value of an integer column isn't an integer.",
        ),
        isRequired=("FIELD", "conformance", "A required value is null."),
        isPrimaryKey=("FIELD", "conformance", "A key occurs more than once."),
        isForeignKey=(
            "FIELD",
            "conformance",
            "A value is absent from its parent table.",
        ),
        measurePeriodOverlap=(
            "TABLE",
            "plausibility",
            "Two periods of one person share a day.",
        ),
    ),
    **_build_checks(
        "convention",
        fkDomain=("FIELD", "conformance", "A concept belongs to another domain."),
        fkClass=("FIELD", "conformance", "A concept belongs to another class."),
        isStandardValidConcept=(
            "FIELD",
            "conformance",
            "A concept is unknown, not standard or no longer valid.",
        ),
        standardConceptRecordCompleteness=(
            "FIELD",
            "completeness",
            "A row has no standard concept.",
        ),
        sourceConceptRecordCompleteness=(
            "FIELD",
            "completeness",
            "A row has no source concept.",
        ),
        sourceValueCompleteness=(
            "FIELD",
            "completeness",
            "A source value was left unmapped.",
        ),
        mappedProportion=(
            "FIELD",
            "completeness",
            "Too small a share of the column is mapped.",
        ),
        measurePersonCompleteness=(
            "TABLE",
            "completeness",
            "A person has no row in the table.",
        ),
        measureConditionEraCompleteness=(
            "TABLE",
            "completeness",
            "A person has a mapped condition but no era.",
        ),
    ),
    **_build_checks(
        "characterization",
        measureValueCompleteness=("FIELD", "completeness", "A value is null."),
        plausibleValueLow=(
            "FIELD",
            "plausibility",
            "A number or date lies below its bound.",
        ),
        plausibleValueHigh=(
            "FIELD",
            "plausibility",
            "A number or date lies above its bound.",
        ),
        plausibleStartBeforeEnd=(
            "FIELD",
            "plausibility",
            "A row starts after it ends.",
        ),
        plausibleTemporalAfter=(
            "FIELD",
            "plausibility",
            "A date precedes another date of its row or person.",
        ),
        plausibleAfterBirth=(
            "FIELD",
            "plausibility",
            "A date precedes the person's birth.",
        ),
        plausibleBeforeDeath=(
            "FIELD",
            "plausibility",
            "A date lies well after the person's death.",
        ),
        plausibleDuringLife=(
            "FIELD",
            "plausibility",
            "The older name of plausibleBeforeDeath.",
        ),
        withinVisitDates=(
            "FIELD",
            "conformance",
            "An event lies more than a week outside its visit.",
        ),
        plausibleGender=(
            "CONCEPT",
            "plausibility",
            "A concept is recorded for a person of another gender.",
        ),
        plausibleGenderUseDescendants=(
            "CONCEPT",
            "plausibility",
            "As plausibleGender, for a whole branch.",
        ),
        plausibleUnitConceptIds=(
            "CONCEPT",
            "plausibility",
            "A test has a unit that isn't allowed for it.",
        ),
        conceptValueLow=(
            "CONCEPT",
            "plausibility",
            "A value lies below the bound for its test and unit.",
        ),
        conceptValueHigh=(
            "CONCEPT",
            "plausibility",
            "A value lies above the bound for its test and unit.",
        ),
        prevalenceLow=(
            "CONCEPT",
            "plausibility",
            "A concept has too small a share of the table's rows.",
        ),
        prevalenceHigh=(
            "CONCEPT",
            "plausibility",
            "A concept has too large a share of the table's rows.",
        ),
        repeatedConcept=(
            "CONCEPT",
            "plausibility",
            "A person has a once-only concept several times.",
        ),
    ),
}

# Included in reports of any severity, because they distinguish a missing or empty column from a clean one.
ALWAYS_RUN = ("cdmTable", "cdmField", "measureValueCompleteness")

# These checks run on raw strings. All others compare values and so require typed columns.
RAW_TEXT_CHECKS = (
    "cdmDatatype",
    "isRequired",
    "isPrimaryKey",
    "isForeignKey",
    "measureValueCompleteness",
)

# Checks on the order of a person's dates, and the wider set of longitudinal per-person checks.
DATE_ORDER_CHECKS = (
    "plausibleBeforeDeath",
    "plausibleDuringLife",
    "plausibleTemporalAfter",
)
LIFETIME_CHECKS = (
    *DATE_ORDER_CHECKS,
    "measureConditionEraCompleteness",
    "measurePeriodOverlap",
)

# Deprecated checks that still run, mapped to their recommended replacements.
DEPRECATED = {
    "plausibleDuringLife": "plausibleBeforeDeath",
    "plausibleTemporalAfter": "plausibleStartBeforeEnd or plausibleAfterBirth",
}


def _validate_choices(
    label: str, values: Sequence[str], choices: Sequence[str]
) -> None:
    if unknown := [value for value in values if value not in choices]:
        raise ValueError(
            f"Unknown {label} {', '.join(unknown)}; choose from {', '.join(choices)}."
        )


def select_rules(
    rules: DataFrame,
    severities: Sequence[str] | None = SEVERITIES,
    *,
    levels: Sequence[str] = LEVELS,
    names: Sequence[str] = (),
    exclude_tables: Sequence[str] = (),
    always: Sequence[str] = (),
) -> DataFrame:
    """Filter rules or results by severity, level, name and table. Checks in `always` bypass the severity filter.

    `severities=None` matches any severity, and an empty `names` matches all checks.
    Rules that are neither table-level nor concept-level are treated as field-level.
    """
    _validate_choices("severity", severities or (), SEVERITIES)
    _validate_choices("level", levels, LEVELS)
    conditions = [
        (
            "TRUE"
            if severities is None
            else f"({is_in('severity', severities)} OR {is_in('check_name', always)})"
        ),
        is_in(f"IF({is_in('check_level', LEVELS)}, check_level, 'FIELD')", levels),
        f"NOT {is_in('table_name', exclude_tables)}",
        is_in("check_name", names) if names else "TRUE",
    ]
    return rules.filter(" AND ".join(conditions))
