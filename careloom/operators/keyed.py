"""Updates, deletes and inserts as DataFrame transformations. Each returns the new version of the table."""

from pyspark.sql import DataFrame

from careloom.functions.sql import quoted
from careloom.operators.frames import aggregate_for_join
from careloom.operators.joins import lookup_join
from careloom.runtime import materialize


def update_rows(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Update rows that match on `key` with the values from `updates_df`, including nulls.

    Keys in `updates_df` must be unique.
    """
    update_cols = [column for column in updates_df.columns if column != key]
    update_structs_df = updates_df.selectExpr(
        key, f"struct({', '.join(map(quoted, update_cols))}) AS _change"
    )

    def build_column_expr(column: str) -> str:
        quoted_col = quoted(column)
        return (
            f"IF(_change IS NULL, {quoted_col}, _change.{quoted_col}) AS {quoted_col}"
            if column in update_cols
            else quoted_col
        )

    return lookup_join(target_df, update_structs_df, [key], "left").selectExpr(
        *map(build_column_expr, target_df.columns)
    )


def filter_by_keys(target_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in `keys_df`."""
    return lookup_join(
        target_df, aggregate_for_join(keys_df, [key]), [key], "left_semi"
    ).selectExpr(*map(quoted, target_df.columns))


def delete_rows(target_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Delete the rows whose key is in `keys_df`."""
    return lookup_join(
        target_df, aggregate_for_join(keys_df, [key]), [key], "left_anti"
    ).selectExpr(*map(quoted, target_df.columns))


def update_and_delete(
    target_df: DataFrame, updates_df: DataFrame, delete_keys_df: DataFrame, key: str
) -> DataFrame:
    """Apply `update_rows` and `delete_rows` with a single join against the target table."""
    update_actions_df = delete_rows(updates_df, delete_keys_df, key).selectExpr(
        "*", "TRUE AS _stays"
    )
    delete_actions_df = delete_keys_df.selectExpr(key, "FALSE AS _stays").distinct()
    actions_df = materialize(
        update_actions_df.unionByName(delete_actions_df, allowMissingColumns=True)
    )
    return (
        update_rows(target_df.selectExpr("*", "TRUE AS _stays"), actions_df, key)
        .filter("_stays")
        .drop("_stays")
    )


def insert_missing(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Idempotently insert the source rows whose key is not already in the target."""
    return target_df.unionByName(
        source_df.join(
            aggregate_for_join(filter_by_keys(target_df, source_df, key), [key]),
            key,
            "left_anti",
        )
    )


def replace_rows(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert by deleting all target rows whose key is in `source_df`, then appending `source_df`."""
    return delete_rows(target_df, source_df, key).unionByName(source_df)
