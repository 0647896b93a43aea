"""Evaluate a table of data quality rules against a dataset, producing one result per rule."""

import warnings
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from careloom.functions.sql import literal_columns, is_in, recode
from careloom.operators.frames import aggregate, create_literal_df, union_all
from careloom.quality.catalog import (
    CHECKS,
    DATE_ORDER_CHECKS,
    DEPRECATED,
    RAW_TEXT_CHECKS,
)
from careloom.quality.concept_rules import SCOPES, Scope
from careloom.quality.dataset import Dataset
from careloom.quality.field_measures import (
    COUNTS_SCHEMA,
    MEASURES,
    group_by_key,
    find_date_order_violations,
)
from careloom.runtime import parallel_map, materialize
from careloom.sources.schemas import (
    RULES_SCHEMA,
    conform_to_schema,
    parse_schema,
    empty_table,
)

_RULE_COLUMNS = (
    "rule_id",
    "check_name",
    "check_level",
    "severity",
    "category",
    "table_name",
    "field_name",
    "concept_id",
    "description",
    "threshold",
    "blocking",
)
RESULTS_SCHEMA = {
    **{name: RULES_SCHEMA[name] for name in _RULE_COLUMNS},
    **COUNTS_SCHEMA,
    "share": "double",
    "status": "string",
    "error": "string",
}
_MISORDERED_DATES_SCHEMA = parse_schema(
    """
    rule_id check_name table_name field_name row_id person_id date_value:timestamp_ntz limit_value:timestamp_ntz"""
)


@dataclass(frozen=True)
class CustomRule:
    """A user-defined rule. `violation` selects the table's invalid rows.

    It can be a SQL condition, a Column, or a function that takes the table and returns those rows.
    """

    rule_id: int
    check_name: str
    table_name: str
    violation: str | Column | Callable[[DataFrame], DataFrame]
    severity: str = "fatal"
    category: str = "plausibility"
    threshold: float = 0.0
    blocking: bool = False
    description: str | None = None


def run_checks(
    data: Dataset,
    rules: DataFrame,
    custom_rules: Sequence[CustomRule] = (),
    checks: Sequence[str] = (),
    known: Mapping[int, tuple[int, int]] | None = None,
) -> DataFrame:
    """Return one result per rule with `violations`, `denominator`, their ratio `share`, and `status`.

    A rule fails when `share` exceeds its threshold. It is `not_applicable` when there is nothing
    to count: its table, column or a parameter is missing, or its severity has no such check. A
    custom rule that can't be evaluated gets the status `error` and doesn't stop the others; one
    with a duplicate ID raises ValueError. If `checks` is given, only those run, at any severity and level.
    `known` maps rule IDs to precomputed (violations, denominator); those field rules aren't re-evaluated.
    """
    spark, known = rules.sparkSession, known or {}
    _require_unique_rule_ids(rules, custom_rules)
    runnable = select_runnable_rules(data.tables, rules, checks)
    specs = collect_rule_specs(runnable)
    for check in DEPRECATED.keys() & {rule.check_name for rule in specs}:
        warnings.warn(
            f"{check} is deprecated in favour of {DEPRECATED[check]}.",
            FutureWarning,
            stacklevel=2,
        )
    specs_by_view = group_specs_by_view(
        data, [rule for rule in specs if rule.rule_id not in known]
    )
    measures = [
        partial(measure, *view_and_specs)
        for view_and_specs in specs_by_view.items()
        for measure in MEASURES
    ]
    measures += [
        partial(_count_scope_violations, data, runnable, *column)
        for column in get_scoped_columns(data, specs)
    ]
    count_dfs = [
        counts
        for group in parallel_map(_materialize_measure, measures)
        for counts in group
    ]
    custom_results = parallel_map(
        partial(_run_custom_rules, data),
        group_by_key(custom_rules, lambda rule: rule.table_name).values(),
    )
    driver_counts = chain(
        ((rule_id, *counts, None) for rule_id, counts in known.items()), *custom_results
    )
    rule_counts = create_literal_df(
        spark, driver_counts, {**COUNTS_SCHEMA, "error": "string"}
    )
    if count_dfs:
        rule_counts = rule_counts.unionByName(
            union_all(count_dfs), allowMissingColumns=True
        )

    all_rules = union_all(
        [
            conform_to_schema(rules, RULES_SCHEMA),
            *(_custom_rule_to_df(spark, rule) for rule in custom_rules),
        ]
    )
    status_expr = """
        CASE WHEN error IS NOT NULL THEN 'error' WHEN share IS NULL THEN 'not_applicable'
             WHEN share > threshold THEN 'fail' ELSE 'pass' END"""
    return (
        all_rules.join(rule_counts, "rule_id", "left")
        .selectExpr("*", "try_divide(violations, denominator) AS share")
        .selectExpr(
            *_RULE_COLUMNS,
            "coalesce(violations, 0) AS violations",
            "coalesce(denominator, 0) AS denominator",
            "share",
            f"{status_expr} AS status",
            "error",
        )
    )


def list_misordered_dates(data: Dataset, rules: DataFrame) -> DataFrame:
    """Return one row per death or date-order rule and violating row."""
    specs = collect_rule_specs(
        select_runnable_rules(data.tables, rules, DATE_ORDER_CHECKS)
    )
    return union_all(
        [
            empty_table(rules.sparkSession, _MISORDERED_DATES_SCHEMA),
            *find_date_order_violations(data, specs),
        ]
    )


def _materialize_measure(measure: Callable[[], Iterable[DataFrame]]) -> list[DataFrame]:
    return parallel_map(materialize, measure())


def _require_unique_rule_ids(
    rules: DataFrame, custom_rules: Sequence[CustomRule]
) -> None:
    id_counts = Counter(rule.rule_id for rule in custom_rules)
    if id_counts:
        id_counts.update(
            row.rule_id
            for row in rules.filter(is_in("rule_id", id_counts))
            .select("rule_id")
            .collect()
        )
    if duplicate_ids := sorted(
        rule_id for rule_id, count in id_counts.items() if count > 1
    ):
        raise ValueError(
            f"Custom rules need ids of their own; {duplicate_ids} are used twice."
        )


def select_runnable_rules(
    tables: Collection[str], rules: DataFrame, checks: Sequence[str] = ()
) -> DataFrame:
    """Select the rules for `checks` or, by default, the rules whose severity matches the check catalog.

    Characterization has both field and concept checks, so its rules must also match on level.
    Only fatal rules can target the `concept` table.
    """
    table_filter = is_in("table_name", tables)
    if checks:
        return rules.filter(f"{is_in('check_name', checks)} AND {table_filter}")
    expected_severity = recode(
        "check_name", {name: check.severity for name, check in CHECKS.items()}
    )
    level_matches = f"(check_level <=> 'CONCEPT') = ({is_in('check_name', SCOPES)})"
    matching_rules = rules.filter(
        f"severity = {expected_severity} AND (severity != 'characterization' OR {level_matches})"
    )
    return matching_rules.filter(f"severity = 'fatal' OR {table_filter}")


def collect_rule_specs(rules: DataFrame) -> list[Row]:
    """Collect the specs needed to build the queries: the field rules and the columns that have concept rules.

    Only a few rows per model column reach the driver. The concept rules themselves stay distributed.
    """
    parameters = (
        "rule_id",
        "other_table",
        "other_field",
        "expected",
        "bound",
        "bound_date",
    )
    parameter_exprs = (
        f"IF({is_in('check_name', SCOPES)}, NULL, {name}) AS {name}"
        for name in parameters
    )
    specs = (
        rules.selectExpr("check_name", "table_name", "field_name", *parameter_exprs)
        .distinct()
        .collect()
    )
    return sorted(specs, key=lambda rule: rule.rule_id or 0)


def group_specs_by_view(
    data: Dataset, specs: Sequence[Row]
) -> dict[Dataset, list[Row]]:
    """Group rule specs by the view they run against: the dataset itself or its raw, as-delivered values."""
    return group_by_key(
        specs,
        lambda rule: data.delivered if rule.check_name in RAW_TEXT_CHECKS else data,
    )


def get_scoped_columns(
    data: Dataset, specs: Sequence[Row]
) -> set[tuple[Scope, str, str]]:
    """Return the distinct (scope, table, field) targets of concept rules whose column exists in the dataset."""
    columns = (
        (SCOPES.get(rule.check_name), rule.table_name, rule.field_name)
        for rule in specs
    )
    return {
        (scope, table, field)
        for scope, table, field in columns
        if scope and data.has(table, field)
    }


def _count_scope_violations(
    data: Dataset, rules: DataFrame, scope: Scope, table: str, field: str
) -> list[DataFrame]:
    scoped_rows = scope(data, rules, table, field)
    if scoped_rows is None:
        return []
    return [
        aggregate(
            scoped_rows,
            ["rule_id"],
            "count_if(violated) AS violations",
            "count(*) AS denominator",
        )
    ]


def _run_custom_rules(
    data: Dataset, rules: Sequence[CustomRule]
) -> list[tuple[int, int, int, str | None]]:
    """Run custom rules on one table and return (rule_id, violations, denominator, error) for each.

    Conditions share a single scan. If evaluation raises, the rules are bisected to isolate the error.
    """
    if not data.has(rules[0].table_name):
        return [(rule.rule_id, 0, 0, None) for rule in rules]
    df = data[rules[0].table_name]
    conditions = {
        rule.rule_id: (
            expr(rule.violation) if isinstance(rule.violation, str) else rule.violation
        )
        for rule in rules
        if isinstance(rule.violation, str | Column)
    }
    try:
        total, *counts = df.agg(
            F.count("*"), *map(count_if, conditions.values())
        ).first()
        callable_counts = {
            rule.rule_id: rule.violation(df).count()
            for rule in rules
            if rule.rule_id not in conditions
        }
        return [
            (rule_id, count, total, None)
            for rule_id, count in (*zip(conditions, counts), *callable_counts.items())
        ]
    except Exception as error:
        if len(rules) == 1:
            return [
                (
                    rules[0].rule_id,
                    0,
                    0,
                    f"{type(error).__name__}: {str(error).strip()}".splitlines()[0],
                )
            ]
    return _run_custom_rules(data, rules[: len(rules) // 2]) + _run_custom_rules(
        data, rules[len(rules) // 2 :]
    )


def _custom_rule_to_df(spark: SparkSession, rule: CustomRule) -> DataFrame:
    metadata = {
        name: value for name, value in vars(rule).items() if name != "violation"
    }
    return conform_to_schema(
        spark.range(1, numPartitions=1).selectExpr(
            *literal_columns(check_level="TABLE", **metadata)
        ),
        RULES_SCHEMA,
    )


def select_outcomes(results: DataFrame) -> DataFrame:
    """Select each rule's ID, check name, metrics and status, omitting the other rule metadata."""
    return results.selectExpr(
        "rule_id", "check_name", "violations", "denominator", "share", "status"
    )


def get_blocking_failures(results: DataFrame) -> DataFrame:
    """Return the failed or errored results that block publication."""
    return results.filter("blocking AND status IN ('fail', 'error')")


def filter_results(
    results: DataFrame,
    checks: Sequence[str] = (),
    fields: Sequence[str] = (),
    violated_only: bool = False,
) -> DataFrame:
    """Filter results by check name and field name. An empty list matches everything."""
    if checks:
        results = results.filter(is_in("check_name", checks))
    if fields:
        results = results.filter(is_in("field_name", fields))
    return results.filter("violations > 0") if violated_only else results


def compare_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two runs rule by rule. A rule present in only one run has nulls for the other."""
    join_keys = ["rule_id", "check_name"]

    def select_with_suffix(results: DataFrame, suffix: str) -> DataFrame:
        return results.selectExpr(
            *join_keys,
            f"violations AS violations_{suffix}",
            f"status AS status_{suffix}",
        )

    joined = select_with_suffix(before, "before").join(
        select_with_suffix(after, "after"), join_keys, "full_outer"
    )
    return joined.selectExpr(
        *join_keys,
        "violations_before",
        "violations_after",
        "violations_after - violations_before AS delta",
        "status_before",
        "status_after",
    )
