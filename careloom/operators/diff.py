"""Compute schema and row differences between two versions of a table.

Most rows are usually unchanged, so they are pruned before the join. Each task first sums its row hashes per key
hash bucket, negating those of the old version. Identical rows cancel out regardless of row order or file layout,
and only buckets with a nonzero sum are compared further. The probability of missing a change is 1 in 2 ** 64.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructType

from careloom.functions.sql import is_in, quoted
from careloom.operators.frames import aggregate
from careloom.operators.joins import fits_broadcast
from careloom.runtime import materialize

CHANGES = ("added", "removed", "changed")

_NUM_HASH_BUCKETS = 2048
_HASH_BUCKET_EXPR = f"pmod(xxhash64(key), {_NUM_HASH_BUCKETS})"
# If more buckets than this differ, shuffling one checksum per key is cheaper than shuffling their rows.
_MAX_CHANGED_BUCKETS = _NUM_HASH_BUCKETS // 16


def diff_columns(old_df: DataFrame, new_df: DataFrame) -> dict[str, dict]:
    """Return the columns that were added, dropped or changed type, along with their data types."""
    old_types = dict(old_df.dtypes)
    new_types = dict(new_df.dtypes)
    return {
        "added": {
            name: dtype for name, dtype in new_types.items() if name not in old_types
        },
        "dropped": {
            name: dtype for name, dtype in old_types.items() if name not in new_types
        },
        "retyped": {
            name: [old_types[name], dtype]
            for name, dtype in new_types.items()
            if old_types.get(name, dtype) != dtype
        },
    }


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per differing key, with the key columns, the `change` type, and `old` and `new` structs.

    Keys must be unique within each version. All shared columns are compared by default. Comparison is null-safe,
    and columns whose type changed are compared as strings. `old` is null for added rows and `new` for removed rows.
    """
    type_changes = diff_columns(old_df, new_df)["retyped"]
    columns = columns or [
        name for name in old_df.columns if name in new_df.columns and name not in keys
    ]

    def cast_if_type_changed(name: str) -> str:
        return (
            f"CAST({quoted(name)} AS STRING) AS {quoted(name)}"
            if name in type_changes
            else quoted(name)
        )

    def struct_expr(names: Sequence[str]) -> str:
        return f"struct({', '.join(map(cast_if_type_changed, names))})"

    versions = (
        df.selectExpr(
            f"{struct_expr(keys)} AS key", f"{struct_expr(columns or keys)} AS cells"
        )
        for df in (old_df, new_df)
    )
    old_candidates, new_candidates = _prune_unchanged_rows(*versions)
    return (
        old_candidates.toDF("_old_key", "old")
        .join(
            new_candidates.toDF("_new_key", "new"),
            expr("_old_key = _new_key"),
            "full_outer",
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *(
                f"coalesce(_old_key, _new_key).{quoted(key)} AS {quoted(key)}"
                for key in keys
            ),
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "old",
            "new",
        )
    )


def _prune_unchanged_rows(*versions: DataFrame) -> list[DataFrame]:
    """Filter out most rows whose `key` has the same `cells` in the old and new versions."""
    changed_buckets = [
        row.unit
        for row in _find_checksum_mismatches(*versions, _HASH_BUCKET_EXPR).collect()
    ]
    candidates = [
        df.filter(is_in(_HASH_BUCKET_EXPR, changed_buckets)) for df in versions
    ]
    if len(changed_buckets) <= _MAX_CHANGED_BUCKETS:
        return candidates
    changed_key_hashes = materialize(
        _find_checksum_mismatches(*candidates, "xxhash64(key)")
    )
    if not fits_broadcast(changed_key_hashes):
        return candidates
    return [
        df.join(changed_key_hashes, expr("xxhash64(key) = unit"), "left_semi")
        for df in candidates
    ]


def _find_checksum_mismatches(
    old_df: DataFrame, new_df: DataFrame, group_expr: str
) -> DataFrame:
    """Return the groups (`unit`) whose checksums differ. Hashes are summed in 32-bit halves to avoid overflow."""
    select_exprs = [f"{group_expr} AS unit", f"{_row_hash_expr(old_df)} AS digest"]
    signed_hashes = old_df.selectExpr(*select_exprs, "-1 AS sign").union(
        new_df.selectExpr(*select_exprs, "1 AS sign")
    )
    checksum_exprs = (
        "sum(sign * shiftright(digest, 32)) AS high",
        "sum(sign * shiftright(shiftleft(digest, 32), 32)) AS low",
    )
    return (
        aggregate(signed_hashes, ["unit"], *checksum_exprs)
        .filter("high != 0 OR low != 0")
        .select("unit")
    )


def _row_hash_expr(df: DataFrame) -> str:
    """Build a hash expression over `key` and `cells`. Spark's hash skips nulls, so null positions are hashed too."""
    hash_inputs = []
    for column in df.schema:
        for field in column.dataType:
            field_path = f"{column.name}.{quoted(field.name)}"
            is_nested = isinstance(field.dataType, ArrayType | StructType)
            hash_inputs += [
                field_path,
                f"{field_path} IS NULL",
                *([f"to_json({field_path})"] if is_nested else []),
            ]
    return f"xxhash64({', '.join(hash_inputs)})"
