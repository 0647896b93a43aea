"""Global row numbering without processing a whole table or a hot key in a single task.

Rows are range-sorted and materialized with the id of their block (sorted partition).
A row's position is its offset within its block plus the total size of the preceding blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careloom.functions.sql import literal
from careloom.operators.frames import aggregate, aggregate_for_join
from careloom.runtime import materialize, get_parquet_codec

# `monotonically_increasing_id` stores the row number in this many low bits and the partition id above them.
ROW_BITS = 33
BLOCK_ID_EXPR = f"shiftright(_slot, {ROW_BITS})"


def sort_into_blocks(
    df: DataFrame, order_by: Sequence[str], dropping: Sequence[str] = ()
) -> DataFrame:
    """Sort the rows, nulls last, and materialize them with the `_slot` column used by `BLOCK_ID_EXPR`.

    The source partition id is the final sort key. It lets a large group of equal rows span
    several blocks and, unlike a random salt, is deterministic across task retries.
    `dropping` lists columns that are only used for sorting and aren't materialized.
    """
    sort_keys = [expr(key).asc_nulls_last() for key in (*order_by, "_origin")]
    sorted_df = df.selectExpr("*", "spark_partition_id() AS _origin").orderBy(
        *sort_keys
    )
    indexed_df = sorted_df.selectExpr(
        "* EXCEPT (_origin)", "monotonically_increasing_id() AS _slot"
    )
    return materialize(
        indexed_df.drop(*dropping), compression=get_parquet_codec(df.sparkSession)
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    dropping: Sequence[str] = (),
) -> DataFrame:
    """Prepend a column of ids 1..N ordered by the `order_by` expressions, nulls last, and drop the `dropping` columns."""
    sorted_df = sort_into_blocks(df, order_by, dropping)
    start_id_expr = (
        _block_start_id_expr(sorted_df, BLOCK_ID_EXPR)
        if len(sorted_df.inputFiles()) > 1
        else "1"
    )
    return sorted_df.selectExpr(
        f"{start_id_expr} + (_slot & {(1 << ROW_BITS) - 1}) AS {output_col}",
        "* EXCEPT (_slot)",
    )


def assign_ids_by_block(
    df: DataFrame, block_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Assign ids like `assign_ids` when `block_col` splits the sort order into bounded ranges, numbered from 0.

    Input that is bucketed by that column is sorted without a shuffle.
    """
    order_clause = ", ".join(f"{key} NULLS LAST" for key in order_by)
    offset_expr = (
        f"row_number() OVER (PARTITION BY {block_col} ORDER BY {order_clause}) - 1"
    )
    return df.selectExpr(
        f"{_block_start_id_expr(df, block_col)} + {offset_expr} AS {output_col}",
        f"* EXCEPT ({block_col})",
    )


def with_range_partition_id(
    df: DataFrame, key_expr: str, bounds: Sequence[str], output_col: str
) -> DataFrame:
    """Add a range partition id: the number of ascending `bounds` that `key_expr` exceeds, found by binary search.

    Unlike `repartitionByRange`, this applies the same boundaries to several tables, before any of them is shuffled.
    """
    df = df.selectExpr(
        "*",
        f"{key_expr} AS _key",
        f"array({', '.join(bounds)}) AS _bounds",
        f"0 AS {output_col}",
    )
    for step in (1 << power for power in reversed(range(len(bounds).bit_length()))):
        df = df.withColumn(
            output_col,
            expr(
                f"{output_col} + IF(_key > get(_bounds, {output_col} + {step - 1}), {step}, 0)"
            ),
        )
    return df.drop("_key", "_bounds")


def _block_start_id_expr(df: DataFrame, block_expr: str) -> str:
    """Build a SQL expression for the first id in a row's block. It contains one literal per shuffle partition."""
    block_sizes = dict(aggregate(df, [block_expr], "count(*)").collect())
    start_ids = accumulate(
        (
            block_sizes.get(block_id, 0)
            for block_id in range(max(block_sizes, default=0))
        ),
        initial=1,
    )
    return f"array({', '.join(map(literal, start_ids))})[CAST({block_expr} AS INT)]"


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows 1..N. Groups may be of any size; their keys must not be null."""
    numbered_df = assign_ids(df, [*keys, *order_by], "_position")
    group_starts_df = aggregate_for_join(numbered_df, keys, "min(_position) AS _start")
    return numbered_df.join(group_starts_df, list(keys)).selectExpr(
        "* EXCEPT (_position, _start)", f"_position - _start + 1 AS {output_col}"
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
    *,
    stretch: str,
    crowded: str = "TRUE",
) -> DataFrame:
    """Add `lag(value_expr)` within each group, without processing a hot group in a single task.

    `stretch` is a non-null expression that splits a group into small chunks of consecutive rows. The lag
    is computed within each chunk; only its first and last rows are windowed together with other chunks.
    This requires a second shuffle, so it only applies to keys matching the non-null hot key predicate `crowded`.
    """
    partition_cols = ", ".join(keys)
    order_clause = ", ".join(f"{key} NULLS LAST" for key in order_by)
    chunk_window = (
        f"OVER (PARTITION BY {partition_cols}, _stretch ORDER BY {order_clause})"
    )
    boundary_window = f"OVER (PARTITION BY {partition_cols}, IF(_place = 1 OR _is_last, NULL, _stretch) ORDER BY {order_clause}, _place)"
    group_lag_expr = f"lag({value_expr}) OVER (PARTITION BY {partition_cols} ORDER BY {order_clause}) AS {output_col}"
    return (
        df.filter(crowded)
        .selectExpr("*", f"{stretch} AS _stretch")
        .selectExpr(
            "*",
            f"lag({value_expr}) {chunk_window} AS _neighbour",
            f"row_number() {chunk_window} AS _place",
            f"lead(FALSE, 1, TRUE) {chunk_window} AS _is_last",
        )
        .selectExpr(
            *df.columns,
            f"IF(_place = 1, lag({value_expr}) {boundary_window}, _neighbour) AS {output_col}",
        )
        .unionByName(df.filter(f"NOT ({crowded})").selectExpr("*", group_lag_expr))
    )
