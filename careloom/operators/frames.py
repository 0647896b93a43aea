"""Helpers for common DataFrame operations."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit

from careloom.functions.sql import quoted


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply `groupBy().agg()` using SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate to one row per key, for the lookup side of a join whose other side may have hot keys.

    Spark splits a skewed partition only if both sides of the join read directly from a shuffle, and an
    aggregate on exactly the join key would sit between the shuffle and the join. Also grouping by the
    key's hash leaves the groups unchanged, but forces a separate shuffle of the aggregated rows for the join.
    """
    group_exprs = [*keys, f"hash({', '.join(keys)}) AS _key_hash"]
    grouped = (
        aggregate(df, group_exprs, *agg_exprs)
        if agg_exprs
        else df.selectExpr(*group_exprs).distinct()
    )
    return grouped.drop("_key_hash")


def union_all(dfs: Iterable[DataFrame], ragged: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. If `ragged` is true, missing columns are filled with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There are no tables to stack.")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid], ragged).unionByName(
        union_all(dfs[mid:], ragged), ragged
    )


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    value_exprs: Mapping[str, str],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry of `value_exprs`, which maps labels to expressions of the same type."""
    wide_df = df.selectExpr(
        *id_columns,
        *(f"{expr} AS _cell_{i}" for i, expr in enumerate(value_exprs.values())),
    )
    aliased_columns = [
        F.expr(f"_cell_{i} AS {quoted(name)}") for i, name in enumerate(value_exprs)
    ]
    return wide_df.unpivot(
        wide_df.columns[: len(id_columns)], aliased_columns, label_column, value_column
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of configuration rows in the JVM, without starting a Python worker."""
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows], default=str)
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in schema.items())
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{fields}>>"))
    )
