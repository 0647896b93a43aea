"""Count violations of table-level and field-level rules.

Each measure selects the rules it supports and evaluates them in a single scan per table, so cost
scales with the number of tables rather than the number of rules. It yields DataFrames with `rule_id`,
`violations` and `denominator` columns. A rule that no measure selects is not applicable. Intermediate
steps are separate functions so that `careloom.quality.findings` can reuse them to list the violations.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from careloom.functions.parsing import is_integer
from careloom.functions.sql import (
    literal_columns,
    literal,
    midnight,
    is_in,
    quoted,
    recode,
)
from careloom.model.concepts import UNMAPPED
from careloom.operators.bitmaps import count_orphans, count_repeats, subtract_ids
from careloom.operators.frames import aggregate, create_literal_df, union_all, unpivot
from careloom.operators.intervals import flag_overlaps
from careloom.operators.joins import (
    fits_broadcast,
    build_candidate_limits_lookup,
    should_prune_lookup,
)
from careloom.operators.packing import packed, unpack_ids
from careloom.operators.profiles import profile_keys
from careloom.quality import faults
from careloom.quality.dataset import (
    CONDITION,
    DEATH,
    INTEGER_TYPES,
    NUMERIC_TYPES,
    PERSON,
    TEMPORAL_TYPES,
    VISIT,
    Dataset,
)

COUNTS_SCHEMA = {"rule_id": "bigint", "violations": "bigint", "denominator": "bigint"}

_RULE_ID_EXPR = "CAST(label AS BIGINT) AS rule_id"

# The (related table, join key) used to look up date limits.
_LimitSource = tuple[str, str]


def _get_applicable_rules(
    data: Dataset, rules: Iterable[Row], *check_names: str
) -> list[Row]:
    """Return the rules for the given checks whose target column exists."""
    return [
        rule
        for rule in rules
        if rule.check_name in check_names and data.has(rule.table_name, rule.field_name)
    ]


def group_by_key(items: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _cells(data: Dataset, column_specs: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Unpivot (table, label, expression) specs into `label` and `value` rows, scanning each table once."""
    exprs_by_table: dict[str, dict[str, str]] = defaultdict(dict)
    for table, label, expression in column_specs:
        exprs_by_table[table][label] = expression
    return union_all(
        unpivot(data[table], [], exprs, "label", "value")
        for table, exprs in exprs_by_table.items()
    )


def _aggregate_rule_counts(
    df: DataFrame, count_exprs: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Evaluate each rule's (violations, denominator) aggregates over the same DataFrame."""
    result_structs = ", ".join(
        f"struct({rule_id}L AS rule_id, {violations} AS violations, {denominator} AS denominator)"
        for rule_id, (violations, denominator) in count_exprs.items()
    )
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results)"
    )


def _violation_count_exprs(violation_expr: str) -> tuple[str, str]:
    return f"count_if({violation_expr})", "count(*)"


def presence(data: Dataset, rules: Sequence[Row]) -> Iterator[DataFrame]:
    """Check for missing tables and columns."""
    results = [
        (rule, data.has(rule.table_name))
        for rule in rules
        if rule.check_name == "cdmTable"
    ]
    results += [
        (rule, data.has(rule.table_name, rule.field_name))
        for rule in rules
        if rule.check_name == "cdmField"
    ]
    if results:
        yield create_literal_df(
            data.spark,
            ((rule.rule_id, int(not exists), 1) for rule, exists in results),
            COUNTS_SCHEMA,
        )


def _is_same_table_rule(rule: Row) -> bool:
    return rule.other_table in (None, rule.table_name)


def row_violation_expr(data: Dataset, rule: Row) -> str | None:
    """Return the rule's violation predicate, or None if the rule cannot be evaluated on a single row."""
    if not data.has(rule.table_name, rule.field_name):
        return None
    field = quoted(rule.field_name)
    data_type = data.type_of(rule.table_name, rule.field_name)
    both_temporal = (
        data_type in TEMPORAL_TYPES
        and data.type_of(rule.table_name, rule.other_field) in TEMPORAL_TYPES
    )
    bound = (
        rule.bound
        if data_type in NUMERIC_TYPES
        else rule.bound_date if data_type in TEMPORAL_TYPES else None
    )
    match rule.check_name:
        case "isRequired" | "measureValueCompleteness":
            return f"{field} IS NULL"
        case "cdmDatatype":
            return (
                "FALSE"
                if data_type in INTEGER_TYPES
                else f"NOT {is_integer(f'CAST({field} AS STRING)')}"
            )
        case "standardConceptRecordCompleteness" | "sourceConceptRecordCompleteness":
            return f"{data.as_id(rule.table_name, rule.field_name)} = {UNMAPPED}"
        case "plausibleValueLow" if bound is not None:
            return f"{field} < {literal(bound)}"
        case "plausibleValueHigh" if bound is not None:
            return f"{field} > {literal(bound)}"
        case "plausibleStartBeforeEnd" if both_temporal:
            return faults.later_than_expr(field, quoted(rule.other_field))
        case "plausibleTemporalAfter" if both_temporal and _is_same_table_rule(rule):
            return faults.later_than_expr(quoted(rule.other_field), field)
    return None


def build_row_rule_aggregates(
    data: Dataset, rules: Sequence[Row]
) -> dict[str, dict[int, tuple[str, str]]]:
    """Build (violations, denominator) aggregates by table and rule ID for rules that need no join or grouping."""
    aggregates_by_table: dict[str, dict[int, tuple[str, str]]] = defaultdict(dict)
    for rule in rules:
        if violation_expr := row_violation_expr(data, rule):
            aggregates_by_table[rule.table_name][rule.rule_id] = _violation_count_exprs(
                violation_expr
            )
    for rule in _get_applicable_rules(data, rules, "mappedProportion"):
        min_ratio = faults.LEAST_MAPPED_SHARE if rule.bound is None else rule.bound
        mapped_ratio = f"try_divide(count_if({data.as_id(rule.table_name, rule.field_name)} != {UNMAPPED}), count(*))"
        aggregates_by_table[rule.table_name][rule.rule_id] = (
            f"IF({mapped_ratio} < {literal(min_ratio)}, 1L, 0L)",
            "least(count(*), 1L)",
        )
    return aggregates_by_table


def row_faults(data: Dataset, rules: Sequence[Row]) -> Iterator[DataFrame]:
    """Count violations of row-level checks: nulls, data types, unmapped concepts, bounds and date order."""
    for table, count_exprs in build_row_rule_aggregates(data, rules).items():
        yield _aggregate_rule_counts(data[table], count_exprs)


class _DateLimit(NamedTuple):
    """A date in a related table that is a lower bound (`is_floor`) or an upper bound for a row's date."""

    table: str
    key: str
    column: str
    is_floor: bool
    slack_days: int = 0

    @property
    def name(self) -> str:
        """The quoted name of the limit column after the join."""
        return quoted(
            f"{'floor' if self.is_floor else 'ceiling'} of {self.table} {self.column} by {self.key}"
        )

    def strictest(self, among: str | None = None) -> str:
        """Build the aggregate that selects the strictest limit per key. `among` overrides the input column."""
        return f"{'max' if self.is_floor else 'min'}({among or quoted(self.column)}) AS {self.name}"

    def broken_by(self, value: str) -> str:
        """Build a predicate that is true when `value` violates the limit."""
        later, earlier = (self.name, value) if self.is_floor else (value, self.name)
        return faults.later_than_expr(later, earlier, self.slack_days)


def _get_date_limits(rule: Row) -> list[_DateLimit]:
    match rule.check_name:
        case "plausibleAfterBirth":
            return [_DateLimit(PERSON, "person_id", "birth_datetime", True)]
        case "plausibleTemporalAfter" if not _is_same_table_rule(rule):
            return [_DateLimit(rule.other_table, "person_id", rule.other_field, True)]
        case "plausibleBeforeDeath" | "plausibleDuringLife":
            grace_days = (
                faults.DEATH_GRACE_DAYS if rule.bound is None else int(rule.bound)
            )
            return [_DateLimit(DEATH, "person_id", "death_date", False, grace_days)]
        case "withinVisitDates":
            return [
                _DateLimit(
                    VISIT,
                    "visit_occurrence_id",
                    "visit_start_date",
                    True,
                    faults.VISIT_SLACK_DAYS,
                ),
                _DateLimit(
                    VISIT,
                    "visit_occurrence_id",
                    "visit_end_date",
                    False,
                    faults.VISIT_SLACK_DAYS,
                ),
            ]
    return []


def _source(rule: Row) -> _LimitSource:
    limit = _get_date_limits(rule)[0]
    return limit.table, limit.key


def related_date_faults(data: Dataset, rules: Sequence[Row]) -> Iterator[DataFrame]:
    """Count dates that fall before the person's birth, after their death, or outside the linked visit.

    Each related table is aggregated to its strictest date per join key, so duplicate keys don't double-count rows.
    """
    applicable_rules = [rule for rule in rules if has_date_limits(data, rule)]
    shared_limits = build_shared_limits(data, applicable_rules)
    for table, table_rules in group_by_key(
        applicable_rules, lambda rule: rule.table_name
    ).items():
        count_exprs = {
            rule.rule_id: _violation_count_exprs(clashes(rule)) for rule in table_rules
        }
        yield _aggregate_rule_counts(
            with_date_limits(data, table, table_rules, shared_limits), count_exprs
        )


def find_date_order_violations(
    data: Dataset, rules: Sequence[Row]
) -> Iterator[DataFrame]:
    """Yield the individual rows that violate death and date-order rules, each with the violated limit."""

    def build_violation_struct(rule: Row) -> str | None:
        field, table = rule.field_name, rule.table_name
        if has_date_limits(data, rule):
            violation_expr = clashes(rule)
            limit_column = _get_date_limits(rule)[0].name
        elif not _get_date_limits(rule) and TEMPORAL_TYPES.issuperset(
            data.type_of(table, name) for name in (field, rule.other_field)
        ):
            violation_expr = faults.later_than_expr(
                quoted(rule.other_field), quoted(field)
            )
            limit_column = quoted(rule.other_field)
        else:
            return None
        metadata_exprs = literal_columns(
            rule_id=rule.rule_id,
            check_name=rule.check_name,
            table_name=table,
            field_name=field,
        )
        date_exprs = [
            f"{midnight(quoted(field))} AS date_value",
            f"{midnight(limit_column)} AS limit_value",
        ]
        return f"IF({violation_expr}, struct({', '.join(metadata_exprs + date_exprs)}), NULL)"

    shared_limits = build_shared_limits(data, rules)
    for table, table_rules in group_by_key(
        filter(build_violation_struct, rules), lambda rule: rule.table_name
    ).items():
        yield with_date_limits(data, table, table_rules, shared_limits).selectExpr(
            f"inline(array_compact(array({', '.join(map(build_violation_struct, table_rules))})))",
            f"{data.row_id(table)} AS row_id",
            f"{data.as_id(table, 'person_id')} AS person_id",
        )


def has_date_limits(data: Dataset, rule: Row) -> bool:
    """Return whether the rule compares dates across tables and the required join keys and date columns exist."""
    table = rule.table_name
    limits = _get_date_limits(rule)
    column_types = [
        data.type_of(table, rule.field_name),
        *(data.type_of(limit.table, limit.column) for limit in limits),
    ]
    has_join_keys = all(
        data.has(table, limit.key) and data.has(limit.table, limit.key)
        for limit in limits
    )
    return bool(limits) and has_join_keys and TEMPORAL_TYPES.issuperset(column_types)


def build_shared_limits(
    data: Dataset, rules: Sequence[Row]
) -> dict[_LimitSource, DataFrame]:
    """Build a date limit lookup for each large table that multiple tables are validated against.

    Each lookup is pruned to the keys with a violation in any of those tables. The person and visit
    tables are therefore shuffled only once, regardless of how many tables reference them.
    """

    def build_lookup(
        related_table: str, join_key: str, lookup_rules: Sequence[Row]
    ) -> DataFrame:
        has_mixed_types = (
            len(
                {
                    data.type_of(rule.table_name, rule.field_name)
                    for rule in lookup_rules
                }
            )
            > 1
        )

        def unpivot_dates(table: str, table_rules: Sequence[Row]) -> DataFrame:
            fields = sorted({quoted(rule.field_name) for rule in table_rules})
            values_sql = ", ".join(map(midnight, fields) if has_mixed_types else fields)
            return data.with_ids(table, join_key).selectExpr(
                join_key, f"explode(array({values_sql})) AS value"
            )

        dates_df = union_all(
            unpivot_dates(*item)
            for item in group_by_key(lookup_rules, lambda rule: rule.table_name).items()
        )
        limits = {limit for rule in lookup_rules for limit in _get_date_limits(rule)}
        limit_aggs = sorted({limit.strictest() for limit in limits})
        violation_expr = " OR ".join(
            sorted(limit.broken_by("value") for limit in limits)
        )
        return build_candidate_limits_lookup(
            dates_df,
            ["value"],
            data.with_ids(related_table, join_key),
            join_key,
            limit_aggs,
            violation_expr,
        )

    return {
        (related_table, join_key): build_lookup(related_table, join_key, lookup_rules)
        for (related_table, join_key), lookup_rules in group_by_key(
            (rule for rule in rules if has_date_limits(data, rule)), _source
        ).items()
        if len({rule.table_name for rule in lookup_rules}) > 1
        and should_prune_lookup(data[related_table])
    }


def with_date_limits(
    data: Dataset,
    table: str,
    rules: Sequence[Row],
    shared_limits: Mapping[_LimitSource, DataFrame] | None = None,
) -> DataFrame:
    """Join the strictest date limits for the given rules to the table. Rows with no violation may have null limits.

    Lookups from `build_shared_limits` are used in place of their related tables. A lookup that is too
    large to broadcast is pruned further to the keys this table needs.
    """

    def build_lookup(
        related_table: str, join_key: str, lookup_rules: Sequence[Row]
    ) -> DataFrame:
        limits = {limit for rule in lookup_rules for limit in _get_date_limits(rule)}
        limits_df = (shared_limits or {}).get((related_table, join_key))
        if limits_df is None:
            limits_df = data.with_ids(related_table, join_key)
            limit_aggs = {limit.strictest() for limit in limits}
        elif fits_broadcast(limits_df):
            return limits_df.select(join_key, *sorted({limit.name for limit in limits}))
        else:
            limit_aggs = {limit.strictest(among=limit.name) for limit in limits}
        fields = sorted({rule.field_name for rule in lookup_rules})
        violation_expr = " OR ".join(sorted(set(map(clashes, lookup_rules))))
        return build_candidate_limits_lookup(
            data.with_ids(table, join_key),
            fields,
            limits_df,
            join_key,
            sorted(limit_aggs),
            violation_expr,
        )

    rules_by_source = group_by_key(filter(_get_date_limits, rules), _source)
    return data.looked_up(
        table,
        [
            build_lookup(*source, lookup_rules)
            for source, lookup_rules in rules_by_source.items()
        ],
    )


def clashes(rule: Row) -> str:
    """Build the rule's violation predicate for the output of `with_date_limits`."""
    return " OR ".join(
        limit.broken_by(quoted(rule.field_name)) for limit in _get_date_limits(rule)
    )


def _is_concept_key(data: Dataset, rule: Row) -> bool:
    references_concept = (rule.other_table, rule.other_field) == (
        "concept",
        "concept_id",
    )
    return (
        references_concept
        and data.type_of(rule.table_name, rule.field_name) in INTEGER_TYPES
    )


def get_concept_lookup_rules(data: Dataset, rules: Sequence[Row]) -> list[Row]:
    """Return the rules that are evaluated by looking up a column's IDs in the vocabulary."""
    concept_rules = [
        rule
        for rule in _get_applicable_rules(data, rules, "fkDomain", "fkClass")
        if rule.expected is not None
    ]
    concept_rules += [
        rule
        for rule in _get_applicable_rules(data, rules, "isForeignKey")
        if _is_concept_key(data, rule)
    ]
    concept_rules += _get_applicable_rules(data, rules, "isStandardValidConcept")
    return concept_rules if data.has("concept") else []


def evaluate_concept_values(data: Dataset, rules: Sequence[Row]) -> DataFrame:
    """Return the row count (`copies`) and a `violated` flag for each `rule_id` and distinct column `value`."""
    columns = sorted({(rule.table_name, rule.field_name) for rule in rules})
    labels = {column: str(index) for index, column in enumerate(columns)}
    rules_df = create_literal_df(
        data.spark,
        (
            (
                rule.rule_id,
                labels[rule.table_name, rule.field_name],
                rule.check_name,
                rule.expected,
            )
            for rule in rules
        ),
        {
            "rule_id": "bigint",
            "label": "string",
            "check_name": "string",
            "expected": "string",
        },
    )
    values_df = _cells(
        data,
        (
            (table, label, data.as_id(table, field))
            for (table, field), label in labels.items()
        ),
    )
    violation_expr = f"""
        CASE check_name
        WHEN 'isForeignKey' THEN value IS NOT NULL AND concept_id IS NULL
        WHEN 'fkDomain' THEN domain_id != expected
        WHEN 'fkClass' THEN value != {UNMAPPED} AND concept_class_id != expected
        ELSE {faults.concept_violation_expr("value")} IS NOT NULL END"""
    return (
        aggregate(values_df, ["label", "value"], "count(*) AS copies")
        .join(data["concept"], expr("value = concept_id"), "left")
        .join(rules_df, "label")
        .selectExpr("rule_id", "value", "copies", f"{violation_expr} AS violated")
    )


def concept_faults(data: Dataset, rules: Sequence[Row]) -> Iterator[DataFrame]:
    """Count concepts that are unknown, non-standard, or in the wrong domain or class.

    Only each column's distinct IDs are joined to the vocabulary.
    """
    if concept_rules := get_concept_lookup_rules(data, rules):
        count_exprs = (
            "sum(IF(violated, copies, 0)) AS violations",
            "sum(copies) AS denominator",
        )
        yield aggregate(
            evaluate_concept_values(data, concept_rules), ["rule_id"], *count_exprs
        )


def iter_primary_key_values(
    data: Dataset, rules: Sequence[Row]
) -> Iterator[tuple[list[Row], DataFrame]]:
    """Yield primary key rules grouped by key type, with their columns unpivoted to `label` (rule ID) and `value`."""
    primary_key_rules = _get_applicable_rules(data, rules, "isPrimaryKey")
    for key_type, rule_group in group_by_key(
        primary_key_rules,
        lambda rule: data.key_type((rule.table_name, rule.field_name)),
    ).items():
        column_specs = (
            (
                rule.table_name,
                str(rule.rule_id),
                f"CAST({quoted(rule.field_name)} AS {key_type})",
            )
            for rule in rule_group
        )
        yield rule_group, _cells(data, column_specs)


def repeated_keys(data: Dataset, rules: Sequence[Row]) -> Iterator[DataFrame]:
    """Count duplicated primary key values, out of all distinct values."""
    for _, keys_df in iter_primary_key_values(data, rules):
        counts_df = (
            count_repeats if dict(keys_df.dtypes)["value"] == "bigint" else profile_keys
        )(keys_df)
        yield counts_df.selectExpr(
            _RULE_ID_EXPR, "repeated_values", "distinct_values"
        ).toDF(*COUNTS_SCHEMA)


class _ForeignKey(NamedTuple):
    """A rule requiring every value in the child column to exist in the parent column."""

    rule: Row
    child: tuple[str, str]
    parent: tuple[str, str]

    @property
    def label(self) -> str:
        """The label that identifies the child column's unpivoted values."""
        return str(self.rule.rule_id)

    @property
    def counts_persons(self) -> bool:
        """Whether this is a person completeness check, where a null person ID also counts as a violation."""
        return self.rule.check_name == "measurePersonCompleteness"


def group_foreign_keys_by_type(
    data: Dataset, rules: Sequence[Row]
) -> dict[str, list[_ForeignKey]]:
    """Group foreign keys by comparison type. Person completeness is treated as a reversed foreign key."""
    foreign_keys = [
        _ForeignKey(
            rule,
            (rule.table_name, rule.field_name),
            (rule.other_table, rule.other_field),
        )
        for rule in _get_applicable_rules(data, rules, "isForeignKey")
        if not _is_concept_key(data, rule)
    ] + [
        _ForeignKey(rule, (PERSON, "person_id"), (rule.table_name, rule.field_name))
        for rule in _get_applicable_rules(data, rules, "measurePersonCompleteness")
    ]
    applicable_keys = (
        fk for fk in foreign_keys if data.has(*fk.child) and data.has(*fk.parent)
    )
    return group_by_key(applicable_keys, lambda fk: data.key_type(fk.child, fk.parent))


def stack_foreign_key_values(
    data: Dataset, foreign_keys: Sequence[_ForeignKey], key_type: str
) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """Return the unpivoted child values, the unpivoted parent values, and a child-to-parent label mapping."""

    def build_column_spec(column: tuple[str, str], label: str) -> tuple[str, str, str]:
        return column[0], label, f"CAST({quoted(column[1])} AS {key_type})"

    parent_labels = {
        parent: str(index)
        for index, parent in enumerate(sorted({fk.parent for fk in foreign_keys}))
    }
    child_df = _cells(
        data, (build_column_spec(fk.child, fk.label) for fk in foreign_keys)
    )
    parent_df = _cells(
        data, (build_column_spec(*item) for item in parent_labels.items())
    )
    return (
        child_df,
        parent_df,
        {fk.label: parent_labels[fk.parent] for fk in foreign_keys},
    )


def find_orphan_values(
    child_df: DataFrame, parent_df: DataFrame, child_to_parent: Mapping[str, str]
) -> DataFrame:
    """Return the distinct labelled child values from `stack_foreign_key_values` that have no matching parent."""
    distinct_df = (
        child_df.dropna()
        .distinct()
        .selectExpr("*", f"{recode('label', child_to_parent)} AS parent")
    )
    return distinct_df.join(
        parent_df.distinct().toDF("parent", "value"), ["parent", "value"], "left_anti"
    ).drop("parent")


def missing_parents(data: Dataset, rules: Sequence[Row]) -> Iterator[DataFrame]:
    """Count foreign key violations and persons with no row in a table. Integer keys are compared as bitmaps."""
    for key_type, foreign_keys in group_foreign_keys_by_type(data, rules).items():
        counts_df = (count_orphans if key_type == "BIGINT" else profile_keys)(
            *stack_foreign_key_values(data, foreign_keys, key_type)
        )
        null_count_expr = f"IF({is_in('label', (fk.label for fk in foreign_keys if fk.counts_persons))}, null_rows, 0)"
        yield counts_df.selectExpr(
            _RULE_ID_EXPR,
            f"orphan_rows + {null_count_expr} AS violations",
            "row_count AS denominator",
        )


def iter_source_values(
    data: Dataset, rules: Sequence[Row]
) -> Iterator[tuple[list[Row], DataFrame]]:
    """Yield the source value rules with each distinct `text` per `label` (rule ID) and its `unmapped` flag."""

    def build_column_spec(rule: Row) -> tuple[str, str, str]:
        text_expr = f"CAST({quoted(rule.field_name)} AS STRING)"
        concept_expr = data.as_id(rule.table_name, rule.other_field)
        return (
            rule.table_name,
            str(rule.rule_id),
            f"struct({text_expr} AS text, {concept_expr} = {UNMAPPED} AS unmapped)",
        )

    source_value_rules = _get_applicable_rules(data, rules, "sourceValueCompleteness")
    if applicable_rules := [
        rule
        for rule in source_value_rules
        if data.has(rule.table_name, rule.other_field)
    ]:
        non_null_df = _cells(data, map(build_column_spec, applicable_rules)).filter(
            "value.text IS NOT NULL"
        )
        group_keys = ["label", f"{packed('value.text')} AS text"]
        yield applicable_rules, unpack_ids(
            aggregate(non_null_df, group_keys, "bool_or(value.unmapped) AS unmapped"),
            "text",
        )


def unmapped_values(data: Dataset, rules: Sequence[Row]) -> Iterator[DataFrame]:
    """Count distinct source values with at least one unmapped row, out of all distinct source values."""
    for _, values_df in iter_source_values(data, rules):
        yield aggregate(
            values_df,
            [_RULE_ID_EXPR],
            "count_if(unmapped) AS violations",
            "count(*) AS denominator",
        )


def iter_period_overlaps(
    data: Dataset, rules: Sequence[Row]
) -> Iterator[tuple[list[Row], DataFrame]]:
    """Yield overlap rules grouped by table and period columns, with an `overlaps` flag per `person_id`."""
    overlap_rules = _get_applicable_rules(data, rules, "measurePeriodOverlap")
    rules_by_period = group_by_key(
        overlap_rules, lambda rule: (rule.table_name, rule.field_name, rule.other_field)
    )
    for (table, *date_columns), rule_group in rules_by_period.items():
        if data.has(table, "person_id") and all(
            data.type_of(table, column) in TEMPORAL_TYPES for column in date_columns
        ):
            yield rule_group, flag_overlaps(
                data[table], "person_id", *map(quoted, date_columns)
            )


def overlapping_periods(data: Dataset, rules: Sequence[Row]) -> Iterator[DataFrame]:
    """Count persons whose periods overlap by at least one day, out of all persons in the table."""
    for rule_group, overlaps_df in iter_period_overlaps(data, rules):
        yield _aggregate_rule_counts(
            overlaps_df,
            {rule.rule_id: _violation_count_exprs("overlaps") for rule in rule_group},
        )


def compute_era_difference(
    data: Dataset, table: str, field: str
) -> tuple[DataFrame, DataFrame]:
    """Return mapped conditions with the person ID as `value`, and bitmaps of those IDs missing from `table.field`."""
    mapped_df = data.with_ids(CONDITION, "person_id", "condition_concept_id").filter(
        f"condition_concept_id != {UNMAPPED}"
    )
    diagnoses_df = mapped_df.selectExpr(
        "'diagnosed' AS label", "person_id AS value", "condition_concept_id"
    )
    eras_df = data[table].selectExpr(
        "'with era' AS label", f"{data.as_id(table, field)} AS value"
    )
    return diagnoses_df, subtract_ids(diagnoses_df, eras_df, {"diagnosed": "with era"})


def iter_era_differences(
    data: Dataset, rules: Sequence[Row]
) -> Iterator[tuple[list[Row], DataFrame, DataFrame]]:
    """Yield era completeness rules grouped by column, with that column's `compute_era_difference` result."""
    era_rules = _get_applicable_rules(data, rules, "measureConditionEraCompleteness")
    if data.has(CONDITION, "person_id", "condition_concept_id"):
        for column, rule_group in group_by_key(
            era_rules, lambda rule: (rule.table_name, rule.field_name)
        ).items():
            yield rule_group, *compute_era_difference(data, *column)


def missing_eras(data: Dataset, rules: Sequence[Row]) -> Iterator[DataFrame]:
    """Count persons with no condition era, out of all persons with a mapped condition."""
    count_exprs = "sum(bit_count(absent))", "sum(distinct_values)"
    for rule_group, _, difference_df in iter_era_differences(data, rules):
        yield _aggregate_rule_counts(
            difference_df, {rule.rule_id: count_exprs for rule in rule_group}
        )


MEASURES = (
    presence,
    row_faults,
    related_date_faults,
    concept_faults,
    repeated_keys,
    missing_parents,
    unmapped_values,
    overlapping_periods,
    missing_eras,
)
