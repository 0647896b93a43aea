"""Defect definitions: where each is injected, which check must detect it, and how it is rolled back."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.frames import create_literal_df
from careloom.quality.catalog import CHECKS
from careloom.sources.schemas import MODEL_PREFIX, RULES_SCHEMA


class RollbackStrategy(Enum):
    """How a defect is rolled back from its backup. The value is the summary written to the fix ledger."""

    RESTORE_FIELD = "Put the backed-up value back."
    RESTORE_ROWS = "Put the backed-up rows in place of the changed ones."
    DELETE_ROWS = "Deleted the row that had been added."
    REINSERT_ROWS = "Inserted the deleted rows again."


@dataclass(frozen=True)
class Issue:
    """A defect type. `field`, `other_field` and `expected` are the parameters of its check."""

    code: str
    table: str
    check: str
    field: str
    summary: str
    undo: RollbackStrategy = RollbackStrategy.RESTORE_FIELD
    other_field: str | None = None
    expected: str | None = None

    @property
    def severity(self) -> str:
        """The severity of the issue's check, which is also its repair stage."""
        return CHECKS[self.check].severity

    @property
    def changed_field(self) -> str | None:
        """The column that the defect modifies, or None if it inserts or deletes whole rows."""
        return (
            None
            if self.undo
            in (RollbackStrategy.DELETE_ROWS, RollbackStrategy.REINSERT_ROWS)
            else self.other_field or self.field
        )

    @property
    def key(self) -> str:
        """The primary key column of the modified table."""
        return f"{self.table}_id"

    @property
    def identifier(self) -> str:
        """The column that identifies affected records in the issue ledger. Table-level checks count persons."""
        return "person_id" if CHECKS[self.check].level == "TABLE" else self.key

    @property
    def stored_table(self) -> str:
        """The name of the modified table in the warehouse."""
        return MODEL_PREFIX + self.table

    @property
    def backup_table(self) -> str:
        """The name of the backup table in the warehouse."""
        return f"backup_{self.code}"


WRONG_DOMAIN = Issue(
    "convention_measurement_fk_domain",
    "measurement",
    "fkDomain",
    "measurement_concept_id",
    "Gave a measurement of a marked visit a concept from another domain.",
    expected="Measurement",
)
NON_STANDARD_DRUG = Issue(
    "convention_drug_is_standard_valid_concept",
    "drug_exposure",
    "isStandardValidConcept",
    "drug_concept_id",
    "Gave the exposure of a marked medication a classification concept.",
)
MISSING_VISIT_END = Issue(
    "fatal_visit_end_date_required",
    "visit_occurrence",
    "isRequired",
    "visit_end_date",
    "Took a visit's end date away.",
)
OVERLAPPING_PERIOD = Issue(
    "fatal_observation_period_overlap",
    "observation_period",
    "measurePeriodOverlap",
    "observation_period_start_date",
    "Copied a person's only observation period under a new id.",
    RollbackStrategy.DELETE_ROWS,
    other_field="observation_period_end_date",
)
OUTSIDE_VISIT = Issue(
    "characterization_observation_within_visit_dates",
    "observation",
    "withinVisitDates",
    "observation_date",
    "Dated an observation a month after its visit ended.",
)
END_BEFORE_START = Issue(
    "characterization_drug_start_before_end",
    "drug_exposure",
    "plausibleStartBeforeEnd",
    "drug_exposure_start_date",
    "Ended an exposure a month before its start.",
    other_field="drug_exposure_end_date",
)
DUPLICATE_KEY = Issue(
    "fatal_measurement_primary_key",
    "measurement",
    "isPrimaryKey",
    "measurement_id",
    "One of two measurements that were given the same id.",
    RollbackStrategy.RESTORE_ROWS,
)
MISSING_PROCEDURES = Issue(
    "convention_procedure_person_completeness",
    "procedure_occurrence",
    "measurePersonCompleteness",
    "person_id",
    "Deleted all procedures of a person.",
    RollbackStrategy.REINSERT_ROWS,
)
MISSING_ERAS = Issue(
    "convention_condition_era_completeness",
    "condition_era",
    "measureConditionEraCompleteness",
    "person_id",
    "Deleted all condition eras of a person.",
    RollbackStrategy.REINSERT_ROWS,
)

# The defects of a standard exercise, two per severity, in injection order.
STANDARD_ISSUES = (
    WRONG_DOMAIN,
    NON_STANDARD_DRUG,
    MISSING_VISIT_END,
    OVERLAPPING_PERIOD,
    OUTSIDE_VISIT,
    END_BEFORE_START,
)
ISSUES = (*STANDARD_ISSUES, DUPLICATE_KEY, MISSING_PROCEDURES, MISSING_ERAS)


def build_issue_rules(spark: SparkSession, issues: Sequence[Issue]) -> DataFrame:
    """Return each `issue_code` with the rule that must detect it, in the standard rules schema."""
    schema = {"issue_code": "string", **RULES_SCHEMA}

    def build_rule_row(issue: Issue) -> list:
        check = CHECKS[issue.check]
        rule = {
            "issue_code": issue.code,
            "rule_id": ISSUES.index(issue) + 1,
            "check_name": issue.check,
            "check_level": check.level,
            "severity": check.severity,
            "category": check.category,
            "table_name": issue.stored_table,
            "field_name": issue.field,
            "other_field": issue.other_field,
            "expected": issue.expected,
            "threshold": 0.0,
            "blocking": False,
            "description": check.violation,
        }
        return [rule.get(column) for column in schema]

    return create_literal_df(spark, map(build_rule_row, issues), schema)
