"""Jobs that update a stored table incrementally and can resume after an interruption.

Each batch is a date window written as first..last, where either bound is optional. A batch is
committed atomically with the checkpoint that marks it as complete.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careloom.model import incremental
from careloom.model.build import create_partial_builder
from careloom.model.incremental import Window
from careloom.operators.frames import aggregate
from careloom.runtime import scratch_space
from careloom.sources.inputs import Inputs
from careloom.sources.upserts import read_current
from careloom.sources.warehouse import Warehouse


def incremental_condition_eras(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    loads: Sequence[str] = ("..2022-12-31", "2023-01-01..2023-12-31", "2024-01-01.."),
    dialect: str = "csv",
) -> DataFrame:
    """Merge the conditions received in each window of `loads` into the stored eras.

    Loads that are already merged are skipped. A load that overlaps another is rejected, since it would
    double-count rows. Returns the stored eras, each with the load that first produced it.
    """
    inputs = Inputs(spark, source, vocabulary, dialect=dialect)
    warehouse = Warehouse(spark, target)
    merged_loads = warehouse.notes.setdefault("merged_loads", [])
    with scratch_space(spark):
        builder = create_partial_builder(inputs)
        for window in map(Window.parse, loads):
            if str(window) in merged_loads:
                continue
            if any(
                window.overlaps(Window.parse(previous_load))
                for previous_load in merged_loads
            ):
                raise ValueError(
                    f"The load {window} overlaps one of those already merged: {', '.join(merged_loads)}."
                )
            batch_df = inputs["patient_records"].filter(window.holds("received_on"))
            merged_loads.append(str(window))
            code_map_df = builder.table("standard_code_map")
            incremental.merge_condition_load(
                warehouse, batch_df, code_map_df, len(merged_loads)
            )
            warehouse.commit()
    return read_current(warehouse, incremental.ERAS)


def backfill_observations(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    start: date | None = None,
    end: date | None = None,
    windows: Sequence[str] = ("..2019-12-31", "2020-01-01..", "2020-01-01..2020-01-31"),
    dialect: str = "csv",
) -> DataFrame:
    """Stage observations by month, from `start` to `end` if either is given, otherwise for each window in order.

    Each window overwrites only its own rows, so it is always safe to rerun. Repeating an interrupted
    call resumes from the first unfinished window. Returns the counts for each stored month.
    """
    observations_df = Inputs(spark, source, dialect=dialect)["observations"]
    planned_windows = [f"{start or ''}..{end or ''}"] if start or end else list(windows)
    parsed_windows = list(map(Window.parse, planned_windows))
    warehouse = Warehouse(spark, target)
    checkpoint = warehouse.notes.get("backfill")
    if (
        not checkpoint
        or checkpoint["planned"] != planned_windows
        or checkpoint["finished"] == planned_windows
    ):
        checkpoint = warehouse.notes["backfill"] = {
            "planned": planned_windows,
            "finished": [],
        }
    for index in range(len(checkpoint["finished"]), len(parsed_windows)):
        incremental.stage_window(warehouse, observations_df, parsed_windows[index])
        checkpoint["finished"].append(planned_windows[index])
        warehouse.commit()
    return aggregate(
        warehouse.read(incremental.MONTHLY_OBSERVATIONS),
        [f"{incremental.MONTH_EXPR} AS month"],
        "count(*) AS row_count",
        "count(DISTINCT patient_id) AS patient_count",
        "count(numeric_value) AS numeric_rows",
    )
