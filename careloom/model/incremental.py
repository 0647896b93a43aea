"""Update stored tables incrementally, recomputing only the data affected by a load or a date window."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from careloom.functions.sql import literal, month_of
from careloom.model import events, periods, staging
from careloom.runtime import materialize
from careloom.sources.skipping import (
    PARQUET_WRITE_OPTIONS,
    filter_by_keys,
    cluster_by_key,
)
from careloom.sources.upserts import upsert
from careloom.sources.warehouse import Warehouse

ERAS = "condition_eras"
ERA_OCCURRENCES = "condition_era_occurrences"
MONTHLY_OBSERVATIONS = "stg_observations_by_month"

UNKNOWN_MONTH = "unknown"
MONTH_EXPR = month_of("observation_date", UNKNOWN_MONTH)


class Window(NamedTuple):
    """An inclusive date range from `first` to `last`. `date.min` or `date.max` leaves that side unbounded."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def parse(cls, text: str) -> "Window":
        """Read a window written like 2020-01-01..2020-01-31, 2020-01-01.. or ..2019-12-31."""
        first, separator, last = text.partition("..")
        window = cls(
            date.fromisoformat(first or str(date.min)),
            date.fromisoformat(last or str(date.max)),
        )
        if not separator or window.first > window.last:
            raise ValueError(f"{text!r} isn't a window of the form first..last.")
        return window

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def holds(self, column: str) -> str:
        """Return a SQL predicate for dates or timestamps in the window. Nulls match if there is no upper bound."""
        start_predicate = (
            "TRUE" if self.first == date.min else f"{column} >= {literal(self.first)}"
        )
        if self.last == date.max:
            return f"({start_predicate} OR {column} IS NULL)"
        return f"({start_predicate} AND {column} < date_add({literal(self.last)}, 1))"

    def overlaps(self, other: "Window") -> bool:
        """Return whether the two windows overlap by at least one day."""
        return self.first <= other.last and other.first <= self.last

    def touches(self, month: str) -> bool:
        """Return whether the window overlaps a yyyy-MM month or, for `UNKNOWN_MONTH`, includes null dates."""
        if month == UNKNOWN_MONTH:
            return self.last == date.max
        return _format_month(self.first) <= month <= _format_month(self.last)


def _format_month(day: date) -> str:
    return day.isoformat()[:7]


def stage_window(warehouse: Warehouse, observations: DataFrame, window: Window) -> None:
    """Overwrite only the rows within `window` in the staged observations, which are partitioned by month.

    Other partitions are untouched, and partially covered months keep their rows outside the window.
    """
    staged = staging.stage_observations(
        observations.filter(window.holds("observation_ts"))
    )
    affected_months = [
        month
        for month in warehouse.parts(MONTHLY_OBSERVATIONS)
        if window.touches(month)
    ]
    if affected_months:
        boundary_partitions = warehouse.read(
            MONTHLY_OBSERVATIONS, map(_format_month, window)
        )
        staged = staged.unionByName(
            boundary_partitions.filter(f"NOT {window.holds('observation_date')}")
        )
    warehouse.replace_parts(MONTHLY_OBSERVATIONS, staged, MONTH_EXPR, affected_months)


def merge_condition_load(
    warehouse: Warehouse, records: DataFrame, standard_map: DataFrame, load_id: int
) -> None:
    """Merge a load of raw records into the stored condition eras.

    A late-arriving row can merge, extend or split eras, so the eras of each patient and concept in the load
    are recomputed from their stored occurrences. Unchanged eras keep their `since_load`.
    """
    mapped = events.map_conditions(
        staging.stage_clinical_records(records, ["conditions"]), standard_map
    )
    occurrences = periods.prepare_era_input(
        mapped.filter("start_date IS NOT NULL"), "patient_id"
    )
    appended = warehouse.append(
        ERA_OCCURRENCES,
        cluster_by_key(occurrences, "patient_id"),
        **PARQUET_WRITE_OPTIONS,
    )
    affected_keys = materialize(
        appended.selectExpr(
            "patient_id AS patient", "concept_id AS condition_concept_id"
        ).distinct()
    )
    history = filter_by_keys(
        warehouse.read(ERA_OCCURRENCES), affected_keys.toDF("patient_id", "concept_id")
    )
    eras = periods.merge_conditions(history, "patient_id").selectExpr(
        "patient_id AS patient",
        "concept_id AS condition_concept_id",
        "start_date AS era_start_date",
        "end_date AS era_end_date",
        "occurrence_count",
    )

    def add_since_load(existing_eras: DataFrame | None) -> DataFrame:
        if existing_eras is None:
            return eras.selectExpr("*", f"{load_id} AS since_load")
        return eras.join(existing_eras, eras.columns, "left").fillna(
            {"since_load": load_id}
        )

    upsert(warehouse, ERAS, affected_keys, add_since_load)
