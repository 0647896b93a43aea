"""Job that compares two stored versions of a table before the newer one is promoted."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.diff import CHANGES, diff_columns, diff_rows
from careloom.operators.frames import aggregate
from careloom.runtime import parallel_map, scratch_space
from careloom.sources import files
from careloom.sources.inputs import Inputs
from careloom.sources.warehouse import Warehouse


def diff_tables(
    spark: SparkSession,
    source: str,
    *,
    newer: str,
    table: str,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    target: str | None = None,
    samples: int = 5,
    dialect: str = "csv",
) -> DataFrame:
    """Compare `table` between the `source` and `newer` folders by key, and write every row that differs.

    Also writes a JSON report with the column changes and, for each change type, a count and sample rows.
    """
    old_df, new_df = (
        Inputs(spark, folder, dialect=dialect)[table] for folder in (source, newer)
    )
    warehouse = Warehouse(spark, target)
    with scratch_space(spark):
        diff_df = warehouse.write(
            f"diff_{table}", diff_rows(old_df, new_df, keys, columns)
        )
    change_counts = dict(aggregate(diff_df, ["change"], "count(*)").collect())

    def summarize_change(change_type: str) -> dict:
        sample_rows = (
            diff_df.filter(f"change = '{change_type}'").orderBy(*keys).take(samples)
        )
        return {
            "count": change_counts.get(change_type, 0),
            "samples": [row.asDict(recursive=True) for row in sample_rows],
        }

    change_summaries = dict(zip(CHANGES, parallel_map(summarize_change, CHANGES)))
    report = {
        "table": table,
        "columns": diff_columns(old_df, new_df),
        "rows": change_summaries,
    }
    files.write_text(
        spark,
        warehouse.report_path(f"diff_{table}.json"),
        json.dumps(report, indent=1, default=str),
    )
    warehouse.commit()
    return diff_df
