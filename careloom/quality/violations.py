"""Find the rows that violate a check, across multiple tables and fields.

`fields` maps each table name to the columns to check. Results include `table_name`, `field_name`
and `row_id` (the table's key column, if it is an ID). Duplicate input rows are not deduplicated.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careloom.functions import parsing
from careloom.functions.sql import literal, midnight, quoted
from careloom.model.concepts import UNMAPPED
from careloom.operators.copies import deduplicate_with_counts, join_where
from careloom.operators.frames import aggregate, aggregate_for_join, union_all, unpivot
from careloom.operators.joins import (
    build_candidate_limits_lookup,
    lookup_join,
    prune_lookup,
)
from careloom.quality import faults
from careloom.quality.dataset import Dataset
from careloom.runtime import parallel_map, materialize

Tables = Mapping[str, DataFrame]
Fields = Mapping[str, Collection[str]]


def _row_identifier_exprs(table: str, df: DataFrame) -> list[str]:
    row_id = Dataset({table: df}).row_id(table)
    return [f"{literal(table)} AS table_name", f"{row_id} AS row_id"]


def _cells(tables: Tables, fields: Fields) -> DataFrame:
    """Unpivot the fields into one row per non-null `value`."""

    def unpivot_table(table: str) -> DataFrame:
        value_exprs = {name: quoted(name) for name in fields[table]}
        return unpivot(
            tables[table],
            _row_identifier_exprs(table, tables[table]),
            value_exprs,
            "field_name",
            "value",
        )

    return union_all(map(unpivot_table, fields)).filter("value IS NOT NULL")


def _filter_invalid_cells(
    cells: DataFrame,
    keys: Sequence[str],
    find_invalid: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the cells whose values `find_invalid` selects, with any columns it adds.

    Only distinct values are validated. The few invalid ones are materialized so that Spark knows their
    size and can broadcast them; the tables are then scanned twice but never shuffled.
    """
    return lookup_join(
        cells, materialize(find_invalid(cells.selectExpr(*keys).distinct())), keys
    )


def _find_violations(
    table: str,
    df: DataFrame,
    fields: Mapping[str, object],
    build_check: Callable[..., list[str]],
    *extra_cols: str,
) -> DataFrame:
    """Return one row per input row and violating field, using a single filtered scan.

    `build_check` takes a quoted field name and its parameter from `fields`. It returns the violation
    condition followed by the output expressions.
    """
    checks = {
        field: build_check(quoted(field), parameter)
        for field, parameter in fields.items()
    }
    violation_exprs = ", ".join(
        f"IF({condition}, struct({', '.join([f'{literal(field)} AS field_name', *output_exprs])}), NULL)"
        for field, (condition, *output_exprs) in checks.items()
    )
    invalid_rows = df.filter(
        " OR ".join(f"({condition})" for condition, *_ in checks.values())
    )
    violations = invalid_rows.selectExpr(
        *_row_identifier_exprs(table, df),
        *extra_cols,
        f"inline(array_compact(array({violation_exprs})))",
    )
    return violations.selectExpr(
        "table_name", "field_name", "* EXCEPT (table_name, field_name)"
    )


def find_missing_values(tables: Tables, fields: Fields) -> DataFrame:
    """Find null values, including the row's `person_id` if the table has one."""

    def find_nulls(table: str, names: Collection[str]) -> DataFrame:
        person_id_expr = f"{Dataset(tables).as_id(table, 'person_id')} AS person_id"
        return _find_violations(
            table,
            tables[table],
            dict.fromkeys(names),
            lambda field, _: [f"{field} IS NULL"],
            person_id_expr,
        )

    return union_all(find_nulls(table, names) for table, names in fields.items())


def find_unmapped_concepts(
    tables: Tables, source_cols: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Find rows with concept 0 and their unmapped `source_value`. `source_cols` maps concept to source columns."""

    def build_check(field: str, source_col: str) -> list[str]:
        return [f"{field} = {UNMAPPED}", f"{quoted(source_col)} AS source_value"]

    return union_all(
        _find_violations(table, tables[table], fields, build_check)
        for table, fields in source_cols.items()
    )


def find_out_of_bounds(
    tables: Tables, bounds: Mapping[str, Mapping[str, Sequence[float | date | None]]]
) -> DataFrame:
    """Find values outside their field's (low, high) bounds, reporting `side` and `number_value` or `date_value`."""

    def build_check(
        field: str, field_bounds: Sequence[float | date | None]
    ) -> list[str]:
        low, high = field_bounds
        below = f"{field} < {literal(low)}"
        above = f"{field} > {literal(high)}"
        number_expr, date_expr = (
            ("NULL", field) if isinstance(low or high, date) else (field, "NULL")
        )
        return [
            f"{below} OR {above}",
            f"IF({below}, 'low', 'high') AS side",
            f"CAST({number_expr} AS DOUBLE) AS number_value",
            f"CAST({date_expr} AS DATE) AS date_value",
        ]

    return union_all(
        _find_violations(table, tables[table], fields, build_check)
        for table, fields in bounds.items()
    )


def find_reversed_periods(
    tables: Tables, end_cols: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Find periods that start after they end. `end_cols` maps start to end columns."""

    def build_check(start: str, end: str) -> list[str]:
        end = quoted(end)
        return [
            faults.later_than_expr(start, end),
            f"{midnight(start)} AS start_value",
            f"{midnight(end)} AS end_value",
        ]

    return union_all(
        _find_violations(table, tables[table], fields, build_check, "person_id")
        for table, fields in end_cols.items()
    )


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Find duplicate non-null keys, with their total and distinct row counts."""
    keys = union_all(
        df.selectExpr(*_row_identifier_exprs(table, df)) for table, df in tables.items()
    )
    key_counts = aggregate(
        keys.filter("row_id IS NOT NULL"),
        ["table_name", "row_id"],
        "count(*) AS copies",
    )
    duplicate_keys = materialize(key_counts.filter("copies > 1"))

    def count_row_variants(table: str, df: DataFrame) -> DataFrame:
        key = Dataset({table: df}).key_of(table)
        table_duplicate_keys = duplicate_keys.filter(
            f"table_name = {literal(table)}"
        ).selectExpr(f"row_id AS {quoted(key)}")
        duplicate_rows = lookup_join(df, table_duplicate_keys, [key], "left_semi")
        return deduplicate_with_counts(duplicate_rows, "_copies").selectExpr(
            *_row_identifier_exprs(table, df), "_copies"
        )

    return aggregate(
        union_all(count_row_variants(table, df) for table, df in tables.items()),
        ["table_name", "row_id AS key_value"],
        "sum(_copies) AS row_count",
        "count(*) AS distinct_rows",
    )


def find_orphan_keys(
    tables: Tables, foreign_keys: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Find foreign key values missing from their parent table. `foreign_keys` maps columns to parent tables."""
    fields_by_parent: dict[str, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for table, references in foreign_keys.items():
        for field, parent in references.items():
            fields_by_parent[parent][table].append(field)

    def find_orphans(parent: str) -> DataFrame:
        parent_keys = (
            tables[parent]
            .selectExpr(f"{quoted(Dataset(tables).key_of(parent))} AS value")
            .distinct()
        )
        cells = _cells(tables, fields_by_parent[parent])
        return _filter_invalid_cells(
            cells,
            ["value"],
            lambda values: values.join(parent_keys, "value", "left_anti"),
        )

    orphans = union_all(parallel_map(find_orphans, fields_by_parent))
    return orphans.selectExpr(
        "table_name", "field_name", "row_id", "value AS missing_value"
    )


def find_mismatched_concepts(
    tables: Tables,
    fields: Fields,
    expectations: DataFrame,
    concept: DataFrame,
    attribute: str,
) -> DataFrame:
    """Find known concepts whose `attribute` (domain or class), reported as `actual`, differs from `expected`.

    `expectations` has `table_name`, `field_name`, `expected` and any extra output columns. A field
    may have several expectations, and a row is returned once for each one it violates.
    """
    concept_attributes = concept.selectExpr(
        "concept_id AS value", "concept_name", f"{attribute} AS actual"
    )
    field_keys = ["table_name", "field_name"]

    def find_invalid(values: DataFrame) -> DataFrame:
        return (
            values.join(concept_attributes, "value")
            .join(expectations, field_keys)
            .filter("actual != expected")
        )

    return _filter_invalid_cells(
        _cells(tables, fields), [*field_keys, "value"], find_invalid
    ).selectExpr(
        *expectations.drop("expected").columns,
        "row_id",
        "value AS concept_id",
        "concept_name",
        "expected",
        "actual",
    )


def find_non_standard_concepts(
    tables: Tables, fields: Fields, concept: DataFrame, allow_unflagged: bool = False
) -> DataFrame:
    """Find non-zero concepts that are unknown, non-standard or invalid, with the first matching `reason`."""
    reason_expr = faults.concept_violation_expr("value", allow_unflagged)

    def find_invalid(values: DataFrame) -> DataFrame:
        joined = values.join(concept, expr("value = concept_id"), "left")
        return joined.selectExpr("value", f"{reason_expr} AS reason").filter(
            "reason IS NOT NULL"
        )

    invalid_cells = _filter_invalid_cells(
        _cells(tables, fields), ["value"], find_invalid
    )
    return invalid_cells.selectExpr(
        "table_name", "field_name", "row_id", "value AS concept_id", "reason"
    )


def find_persons_without_records(person: DataFrame, tables: Tables) -> DataFrame:
    """Return each `person` row once per `table_name` that has no records for its `person_id`."""
    table_bits = union_all(
        df.selectExpr("person_id", f"{1 << index}L AS tables")
        for index, df in enumerate(tables.values())
    )
    missing_table_exprs = ", ".join(
        f"IF(coalesce(_tables, 0) & {1 << index} = 0, {literal(table)}, NULL)"
        for index, table in enumerate(tables)
    )
    presence_masks = aggregate_for_join(
        table_bits, ["person_id"], "bit_or(tables) AS _tables"
    )
    return lookup_join(person, presence_masks, ["person_id"], "left").selectExpr(
        f"explode(array_compact(array({missing_table_exprs}))) AS table_name",
        "* EXCEPT (_tables)",
    )


def find_dates_before_birth(
    tables: Tables, fields: Fields, person: DataFrame
) -> DataFrame:
    """Find dates before the person's birth, once per matching `person` row with a later birth."""

    def select_dates(table: str) -> DataFrame:
        date_exprs = ", ".join(midnight(quoted(name)) for name in fields[table])
        return tables[table].selectExpr(
            *_row_identifier_exprs(table, tables[table]),
            "person_id",
            f"array({date_exprs}) AS dates",
        )

    field_name_cases = (
        f"WHEN {literal(table)} THEN array({', '.join(map(literal, names))})"
        for table, names in fields.items()
    )
    births = person.selectExpr("person_id", "birth_datetime")
    latest_births = aggregate_for_join(
        births, ["person_id"], "max(birth_datetime) AS latest_birth"
    )
    candidates = (
        lookup_join(union_all(map(select_dates, fields)), latest_births, ["person_id"])
        .filter("array_min(dates) < latest_birth")
        .selectExpr("*", "posexplode(dates) AS (place, event_value)")
        .filter("event_value < latest_birth")
        .selectExpr(
            "*",
            f"(CASE table_name {' '.join(field_name_cases)} END)[place] AS field_name",
        )
        .selectExpr("table_name", "field_name", "row_id", "person_id", "event_value")
    )
    violations = join_where(
        candidates, births, "person_id", "event_value < birth_datetime"
    )
    return violations.selectExpr(*candidates.columns, "birth_datetime")


def get_candidate_visit_bounds(
    events: DataFrame, date_col: str, visits: DataFrame
) -> DataFrame:
    """Return the tightest date bounds per visit with an out-of-range event. A small table keeps all its visits."""
    bound_exprs = (
        "max(visit_start_date) AS visit_start_date",
        "min(visit_end_date) AS visit_end_date",
    )
    outside_visit_expr = faults.outside_period_expr(
        date_col, "visit_start_date", "visit_end_date"
    )
    return build_candidate_limits_lookup(
        events,
        [date_col],
        visits,
        "visit_occurrence_id",
        bound_exprs,
        outside_visit_expr,
    )


def flag_outside_visit(
    events: DataFrame,
    date_col: str,
    visits: DataFrame,
    slack_days: int = faults.VISIT_SLACK_DAYS,
) -> DataFrame:
    """Add `outside_visit`, true if the date falls outside any matching visit row. Events are never duplicated."""
    visit_bounds = aggregate_for_join(
        visits,
        ["visit_occurrence_id"],
        "max(visit_start_date) AS _start",
        "min(visit_end_date) AS _end",
    )
    return lookup_join(
        events, visit_bounds, ["visit_occurrence_id"], "left"
    ).selectExpr(
        "* EXCEPT (_start, _end)",
        f"{faults.outside_period_expr(date_col, '_start', '_end', slack_days)} AS outside_visit",
    )


def outside_visit(
    tables: Tables,
    date_cols: Mapping[str, str],
    visits: DataFrame,
    slack_days: int = faults.VISIT_SLACK_DAYS,
) -> DataFrame:
    """Find events more than `slack_days` outside their visit, once per `visits` row they fall outside."""

    def select_events(table: str) -> DataFrame:
        df = tables[table]
        return df.selectExpr(
            *_row_identifier_exprs(table, df),
            "visit_occurrence_id",
            f"{quoted(date_cols[table])} AS event_date",
        )

    events = union_all(map(select_events, date_cols))
    periods = visits.selectExpr(
        "visit_occurrence_id", "visit_start_date", "visit_end_date"
    )
    candidates = flag_outside_visit(events, "event_date", periods, slack_days).filter(
        "outside_visit"
    )
    outside_visit_expr = faults.outside_period_expr(
        "event_date", "visit_start_date", "visit_end_date", slack_days
    )
    violations = join_where(
        candidates, periods, "visit_occurrence_id", outside_visit_expr
    )
    return violations.selectExpr(*events.columns, "visit_start_date", "visit_end_date")


def find_events_after_death(
    events: DataFrame,
    time_col: str,
    deaths: DataFrame,
    join_key: str,
    grace_days: int = faults.DEATH_GRACE_DAYS,
) -> DataFrame:
    """Find events more than `grace_days` after the earliest `death_date` for their `join_key`, adding `days_after`."""
    earliest_deaths = prune_lookup(
        aggregate_for_join(deaths, [join_key], "min(death_date) AS death_date")
    )
    return (
        lookup_join(events, earliest_deaths, [join_key])
        .selectExpr(
            *events.columns,
            "death_date",
            f"CAST(datediff({time_col}, death_date) AS BIGINT) AS days_after",
        )
        .filter(f"days_after > {grace_days}")
    )


def find_type_mismatches(
    tables: Tables, types: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count rows per distinct value that doesn't parse as its field's declared type: "date", "number" or "integer"."""

    def build_check(field: str, declared_type: str) -> list[str]:
        text = f"CAST({field} AS STRING)"
        parse_failed = {
            "date": f"{parsing.as_date(text)} IS NULL",
            "number": f"{parsing.as_number(text)} IS NULL",
            "integer": f"NOT {parsing.is_integer(text)}",
        }[declared_type]
        return [
            f"{text} IS NOT NULL AND {parse_failed}",
            f"{text} AS bad_value",
            f"{literal(declared_type)} AS declared_type",
        ]

    mismatches = union_all(
        _find_violations(table, tables[table], fields, build_check)
        for table, fields in types.items()
    )
    return aggregate(
        mismatches,
        ["table_name", "field_name", "bad_value", "declared_type"],
        "count(*) AS row_count",
    )
