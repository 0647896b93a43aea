"""SQL expressions that define rule violations, shared by the suite's counts and the row-level reports."""

from careloom.functions.sql import midnight
from careloom.model.concepts import UNMAPPED

VISIT_SLACK_DAYS = 7
DEATH_GRACE_DAYS = 60
LEAST_MAPPED_SHARE = 0.8


def later_than_expr(left: str, right: str, tolerance_days: int = 0) -> str:
    """Build a predicate for `left` being more than `tolerance_days` after `right`. Dates are treated as midnight."""
    if tolerance_days:
        return f"datediff({left}, {right}) > {tolerance_days}"
    return f"{midnight(left)} > {midnight(right)}"


def outside_period_expr(
    event_date: str, start: str, end: str, tolerance_days: int = VISIT_SLACK_DAYS
) -> str:
    """Build a predicate for a date more than `tolerance_days` outside a period. Only non-null bounds are checked."""
    return f"({later_than_expr(start, event_date, tolerance_days)} OR {later_than_expr(event_date, end, tolerance_days)})"


def concept_violation_expr(value: str, allow_null_standard_flag: bool = False) -> str:
    """Build an expression for the reason a value is not a valid standard concept, or null if it passes.

    The value must already be left-joined to the concept table. `allow_null_standard_flag` treats a
    concept with a null `standard_concept` as standard, matching legacy audits.
    """
    standard_flag = (
        "coalesce(standard_concept, 'S')"
        if allow_null_standard_flag
        else "standard_concept"
    )
    return f"""
        CASE WHEN {value} IS NULL OR {value} = {UNMAPPED} THEN NULL
             WHEN concept_id IS NULL THEN 'unknown'
             WHEN NOT {standard_flag} <=> 'S' THEN 'non_standard'
             WHEN invalid_reason IS NOT NULL THEN 'invalid' END"""
