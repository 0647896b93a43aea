"""Row-level lineage: an optional column that links each output row to its raw source row."""

from pyspark.sql import DataFrame

ORIGIN = "origin"


def get_origin_columns(df: DataFrame) -> list[str]:
    """Return `[ORIGIN]` if the column exists, else `[]`. Every raw-to-model transformation propagates it."""
    return [ORIGIN] if ORIGIN in df.columns else []


def get_row_lineage(df: DataFrame) -> DataFrame:
    """Select a model table's `row_id` and origin, plus the primary `concept_id` and visit id for event tables."""
    concept_column = next(
        column for column in df.columns if column.endswith("concept_id")
    )
    event_exprs = (
        (f"{concept_column} AS concept_id", "visit_occurrence_id")
        if "visit_occurrence_id" in df.columns
        else ()
    )
    return df.selectExpr(f"{df.columns[0]} AS row_id", ORIGIN, *event_exprs)
