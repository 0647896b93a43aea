"""Inject defects into tables. Each injector raises `InsufficientRowsError` if too few rows qualify."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careloom.functions.sql import literal
from careloom.operators.frames import aggregate, aggregate_for_join
from careloom.operators.keyed import delete_rows, filter_by_keys, update_rows
from careloom.runtime import materialize


class InsufficientRowsError(ValueError):
    """Raised when too few rows qualify for the requested defect."""


class Planted(NamedTuple):
    """A table with an injected defect, and the backup rows needed to roll it back."""

    table: DataFrame
    backup: DataFrame


def require_rows(rows: DataFrame, count: int, description: str) -> DataFrame:
    """Materialize the rows so the selection is evaluated only once, and raise if there are fewer than `count`."""
    selected = materialize(rows)
    if (actual_count := selected.count()) < count:
        raise InsufficientRowsError(
            f"Needed {count} {description}, but found {actual_count}."
        )
    return selected


def _take_lowest_by_key(
    rows: DataFrame, key: str, count: int, description: str
) -> DataFrame:
    return require_rows(
        rows.filter(f"{key} IS NOT NULL").orderBy(key).limit(count), count, description
    )


def _find_unique_values(table: DataFrame, column: str) -> DataFrame:
    return (
        aggregate(table, [column], "count(*) AS copies")
        .filter("copies = 1")
        .drop("copies")
    )


def _update_with_backup(table: DataFrame, updates: DataFrame, key: str) -> Planted:
    return Planted(
        update_rows(table, updates, key), filter_by_keys(table, updates, key)
    )


def inject_wrong_concept(
    table: DataFrame, traced: DataFrame, key: str, field: str
) -> Planted:
    """Set `field` on the traced rows to the `new_concept_id` selected during tracing."""
    updates = traced.selectExpr(key, f"new_concept_id AS {field}").distinct()
    return _update_with_backup(
        table, require_rows(updates, 1, f"marked row that leads to a {key}"), key
    )


def inject_null(table: DataFrame, key: str, field: str) -> Planted:
    """Find the lowest key with a non-null `field`, and set `field` to null on all rows with that key."""
    candidates = table.filter(f"{field} IS NOT NULL").selectExpr(
        key, f"nullif({field}, {field}) AS {field}"
    )
    return _update_with_backup(
        table, _take_lowest_by_key(candidates, key, 1, f"row with a {field}"), key
    )


def inject_period_overlap(periods: DataFrame, key: str) -> Planted:
    """Duplicate the period of the lowest `person_id` that has exactly one, using the next available key."""
    person = _take_lowest_by_key(
        _find_unique_values(periods, "person_id"),
        "person_id",
        1,
        "person with a single period",
    )
    max_key = periods.selectExpr(f"max({key})").first()[0]
    duplicate = filter_by_keys(periods, person, "person_id").withColumn(
        key, expr(literal((max_key or 0) + 1))
    )
    return Planted(periods.unionByName(duplicate), duplicate)


def inject_date_outside_visit(
    events: DataFrame,
    key: str,
    field: str,
    visits: DataFrame,
    count: int = 10,
    days: int = 30,
) -> Planted:
    """Set `field` to `days` days after the visit's end for the `count` lowest-keyed events that have a visit.

    Falls back to joining all events to their visits only if one of the lowest-keyed events references a missing visit.
    """

    def build_date_updates(events_df: DataFrame, visits_df: DataFrame) -> DataFrame:
        shifted_dates = aggregate_for_join(
            visits_df,
            ["visit_occurrence_id"],
            f"date_add(max(visit_end_date), {days}) AS {field}",
        )
        return events_df.join(shifted_dates, "visit_occurrence_id").selectExpr(
            key, field
        )

    linked_events = events.selectExpr(key, "visit_occurrence_id").dropna()
    first_events = materialize(linked_events.orderBy(key).limit(count))
    candidates = materialize(
        build_date_updates(
            first_events, visits.join(first_events, "visit_occurrence_id", "left_semi")
        )
    )
    if candidates.count() < count:
        candidates = build_date_updates(linked_events, visits)
    return _update_with_backup(
        events, _take_lowest_by_key(candidates, key, count, "events with a visit"), key
    )


def plant_end_before_start(
    table: DataFrame, key: str, start: str, end: str, count: int = 10, days: int = 30
) -> Planted:
    """Set `end` to `days` days before `start` for the `count` lowest-keyed rows with a non-null `end`."""
    candidates = table.filter(f"{end} IS NOT NULL").selectExpr(
        key, f"date_sub({start}, {days}) AS {end}"
    )
    return _update_with_backup(
        table, _take_lowest_by_key(candidates, key, count, f"rows with a {end}"), key
    )


def inject_duplicate_key(table: DataFrame, key: str) -> Planted:
    """Overwrite the second-lowest unique key with the lowest. The backup contains both original rows."""
    key_pair = _take_lowest_by_key(
        _find_unique_values(table, key), key, 2, f"rows with a {key} of their own"
    )
    first_key, second_key = map(
        literal, key_pair.selectExpr(f"min({key})", f"max({key})").first()
    )
    with_duplicate = table.withColumn(
        key, expr(f"IF({key} = {second_key}, {first_key}, {key})")
    )
    return Planted(
        with_duplicate, table.filter(f"{key} IN ({first_key}, {second_key})")
    )


def inject_missing_persons(table: DataFrame, count: int) -> Planted:
    """Delete all rows for the `count` lowest person IDs in the table."""
    persons = _take_lowest_by_key(
        table.selectExpr("person_id").distinct(),
        "person_id",
        count,
        "persons with rows",
    )
    return Planted(
        delete_rows(table, persons, "person_id"),
        filter_by_keys(table, persons, "person_id"),
    )
