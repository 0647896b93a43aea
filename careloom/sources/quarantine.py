"""Write loaded tables and route their rejected records to quarantine tables, so no data is lost."""

import json
import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame

from careloom.functions.sql import literal
from careloom.operators.frames import aggregate
from careloom.runtime import parallel_map
from careloom.sources import files
from careloom.sources.delimited import REJECTION_COLUMN
from careloom.sources.warehouse import Warehouse

LOAD_REPORT = "load.json"


def get_quarantine_name(table_name: str) -> str:
    """Return the name of the quarantine table, whose columns are `file`, `reason`, `cell_count` and `raw_record`."""
    return f"rejected_{table_name}"


def write_with_quarantine(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], *, keep_empty: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the tables and their quarantine tables in one pass over each input, and return the stored tables.

    Empty quarantine tables are omitted unless `keep_empty` is set. `LOAD_REPORT` lists each table's loaded
    record count and its rejected counts by reason. A warning is emitted for each table with rejected records.
    """

    def write_table(name: str) -> dict:
        df = tables[name]
        quarantine_name = get_quarantine_name(name)
        rejected = {}
        warehouse.drop(quarantine_name)
        if REJECTION_COLUMN in df.columns:
            columns_by_table = {
                name: df.drop(REJECTION_COLUMN).columns,
                quarantine_name: [REJECTION_COLUMN],
            }
            routing_expr = f"IF({REJECTION_COLUMN} IS NULL, {literal(name)}, {literal(quarantine_name)})"
            warehouse.write_split(df, routing_expr, columns_by_table, columns_by_table)
            quarantined_df = warehouse.read(quarantine_name).select(
                f"{REJECTION_COLUMN}.*"
            )
            rejected = dict(
                sorted(aggregate(quarantined_df, ["reason"], "count(*)").collect())
            )
            warehouse.drop(quarantine_name)
            if rejected or keep_empty:
                warehouse.write(quarantine_name, quarantined_df.hint("rebalance"))
        else:
            warehouse.write(name, df)
        return {
            "loaded": warehouse.read(name).count(),
            "rejected": sum(rejected.values()),
            "reasons": rejected,
        }

    if invalid_names := [name for name in tables if not name.isidentifier()]:
        raise ValueError(f"{invalid_names[0]!r} can't be the name of a table.")
    report = dict(zip(tables, parallel_map(write_table, tables)))
    files.write_text(
        warehouse.spark,
        warehouse.report_path(LOAD_REPORT),
        json.dumps(report, indent=1),
    )
    for name, counts in report.items():
        if counts["rejected"]:
            warnings.warn(
                f"{counts['rejected']} records were set aside in {get_quarantine_name(name)}.",
                stacklevel=2,
            )
    return {name: warehouse.read(name) for name in tables}
