"""Merge-on-read upserts that write only the rows of changed keys.

A table `name` is stored as `name_base` and `name_changes`. Each batch appends its rows to the change log, and
readers take the latest version of each key. Once the change log is as large as the base, the two are compacted,
so the amortized write cost stays proportional to the number of changed rows. Both tables are clustered by their
first key column (`careloom.sources.skipping`), so a small batch also scans little data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from careloom.operators.frames import aggregate_for_join
from careloom.operators.joins import lookup_join
from careloom.sources.skipping import (
    PARQUET_WRITE_OPTIONS,
    KEY_HASH_COLUMN,
    filter_by_keys,
    cluster_by_key,
)
from careloom.sources.warehouse import Warehouse

# Compact after this many batches, however small, to limit the number of folders that readers open.
_MAX_BATCHES = 256


def upsert(
    warehouse: Warehouse,
    name: str,
    keys_df: DataFrame,
    recompute: Callable[[DataFrame | None], DataFrame],
) -> None:
    """Replace the existing rows for the keys in `keys_df` with the result of calling `recompute` on them.

    `keys_df` must have only the key columns, without nulls or duplicates. `recompute` receives None for a new table.
    """
    keys = keys_df.columns
    base_table = f"{name}_base"
    changes_table = f"{name}_changes"
    if base_table in warehouse:
        state = warehouse.notes[changes_table]
        state["batches"] += 1
        updates_df = recompute(read_current(warehouse, name, keys_df)).selectExpr(
            "*", "TRUE AS _is_row"
        )
        # Add a tombstone for each key, so that its old rows are deleted even if it has no new ones.
        changes_df = updates_df.unionByName(
            keys_df.selectExpr("*", "FALSE AS _is_row"), allowMissingColumns=True
        )
        batch_df = cluster_by_key(
            changes_df.selectExpr("*", f"{state['batches']} AS _batch"), keys[0]
        )
        state["rows"] += warehouse.append(
            changes_table, batch_df, **PARQUET_WRITE_OPTIONS
        ).count()
        if state["rows"] < state["base_rows"] and state["batches"] < _MAX_BATCHES:
            return
    current_df = (
        read_current(warehouse, name) if base_table in warehouse else recompute(None)
    )
    compacted_df = warehouse.write(
        base_table, cluster_by_key(current_df, keys[0]), **PARQUET_WRITE_OPTIONS
    )
    warehouse.drop(changes_table)
    warehouse.notes[changes_table] = {
        "keys": keys,
        "base_rows": compacted_df.count(),
        "rows": 0,
        "batches": 0,
    }


def read_current(
    warehouse: Warehouse, name: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read the current rows of a table maintained by `upsert`, optionally filtered to the keys in `keys_df`."""
    base_table = f"{name}_base"
    changes_table = f"{name}_changes"
    keys = warehouse.notes.get(changes_table, {}).get("keys")

    def read_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        return (
            df.drop(KEY_HASH_COLUMN)
            if keys_df is None
            else filter_by_keys(df, keys_df.select(keys))
        )

    base_df = read_table(base_table)
    if changes_table not in warehouse:
        return base_df
    changes_df = read_table(changes_table)
    latest_batch_df = aggregate_for_join(changes_df, keys, "max(_batch) AS _latest")
    updates_df = lookup_join(changes_df, latest_batch_df, keys).filter(
        "_is_row AND _batch = _latest"
    )
    return updates_df.select(base_df.columns).unionByName(
        lookup_join(base_df, latest_batch_df, keys, "left_anti")
    )
