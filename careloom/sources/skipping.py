"""Cluster tables by key hash to enable Parquet data skipping for selective key lookups.

Rows are sorted by a truncated hash of their key and written in small row groups. Reads push a filter on that hash
down to Parquet, which uses each row group's dictionary or Bloom filter to skip groups with no match.
The key itself is unsuitable: a dictionary of patient IDs makes up most of a narrow table.
"""

from pyspark.sql import DataFrame

from careloom.functions.sql import quoted
from careloom.operators.joins import lookup_join

KEY_HASH_COLUMN = "_key_slot"

_KEY_HASH_BITS = 24
_ROWS_PER_ROW_GROUP = 8192
# Maximum number of hashes to push down. A longer IN list matches most row groups in all but the largest tables.
_MOST_SLOTS = 20_000

# Parquet options for writing the output of `cluster_by_key`.
PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": str(_ROWS_PER_ROW_GROUP),
    f"parquet.bloom.filter.enabled#{KEY_HASH_COLUMN}": "true",
    f"parquet.bloom.filter.expected.ndv#{KEY_HASH_COLUMN}": str(_ROWS_PER_ROW_GROUP),
    f"parquet.bloom.filter.fpp#{KEY_HASH_COLUMN}": "0.0001",
}


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Add `KEY_HASH_COLUMN` and cluster the rows by it for writing. Skewed keys are split across several files."""
    return (
        rows.selectExpr("*", f"{_key_hash_expr(key)} AS {KEY_HASH_COLUMN}")
        .hint("rebalance", KEY_HASH_COLUMN)
        .sortWithinPartitions(KEY_HASH_COLUMN)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` on all columns of `keys_df`, the first of which must be the clustering key.

    Rows written without a key hash are still matched, but don't benefit from data skipping.
    """
    if KEY_HASH_COLUMN in df.columns:
        key_hashes = (
            keys_df.selectExpr(_key_hash_expr(keys_df.columns[0]))
            .distinct()
            .take(_MOST_SLOTS + 1)
        )
        if 0 < len(key_hashes) <= _MOST_SLOTS:
            # A single OR predicate would skip nothing: IS NULL is pruned by statistics, and IN by dictionaries.
            candidates_df = df.filter(
                f"{KEY_HASH_COLUMN} IN ({', '.join(str(key_hash) for (key_hash,) in key_hashes)})"
            )
            df = df.filter(f"{KEY_HASH_COLUMN} IS NULL").union(candidates_df)
        df = df.drop(KEY_HASH_COLUMN)
    return lookup_join(df, keys_df, keys_df.columns, "left_semi").select(
        *map(quoted, df.columns)
    )


def _key_hash_expr(key: str) -> str:
    return f"int(shiftrightunsigned(xxhash64(CAST({quoted(key)} AS STRING)), {64 - _KEY_HASH_BITS}))"
