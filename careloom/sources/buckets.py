"""Bucketed tables that can be joined and aggregated on their bucket key without being shuffled.

Each bucket is read by a single task, so hot keys would cause skew. Rows with a hot or null key are
stored separately in unbucketed files and joined only to the lookup rows for those keys.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from careloom.functions.sql import literal, is_in, quoted
from careloom.operators.frames import aggregate
from careloom.operators.joins import lookup_join, prune_lookup
from careloom.runtime import get_parquet_codec
from careloom.sources.schemas import Schema, to_ddl

# A table's subfolders: one for bucketed rows and one for rows with a hot or null key.
BUCKET_SUBFOLDERS = ("bucketed", "crowded")

# Blocks are assigned to buckets by hash, so extra buckets reduce collisions.
_BUCKETS_PER_BLOCK = 4
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing spec: the integer `key` column, the number of `buckets`, and the `hot_keys` excluded from them."""

    key: str
    buckets: int
    hot_keys: Sequence[int]

    @property
    def is_crowded(self) -> str:
        """SQL predicate matching rows with a hot or null key, which are stored unbucketed."""
        return (
            f"({quoted(self.key)} IS NULL OR {is_in(quoted(self.key), self.hot_keys)})"
        )


@dataclass(frozen=True)
class Bucketed:
    """A table split into `bucketed` rows and `crowded` rows (those with a hot or null key).

    The two parts have disjoint keys, so each can be joined or grouped by the key independently.
    """

    bucketed: DataFrame
    crowded: DataFrame
    layout: BucketLayout

    @property
    def rows(self) -> DataFrame:
        """The union of both parts. Downstream operations shuffle as usual."""
        return self.bucketed.unionByName(self.crowded)

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "Bucketed":
        """Apply a key-preserving filter, projection or aggregation to both parts."""
        return replace(
            self, bucketed=transform(self.bucketed), crowded=transform(self.crowded)
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> "Bucketed":
        """Join on the bucket key (inner, left, semi or anti). Only the lookup is shuffled, to match the buckets."""
        join_keys = [self.layout.key]
        hot_key_lookup = prune_lookup(lookup.filter(self.layout.is_crowded))
        skewed_df = lookup_join(self.crowded, hot_key_lookup, join_keys, how)
        return replace(
            self, bucketed=self.bucketed.join(lookup, join_keys, how), crowded=skewed_df
        )


def write_buckets(df: DataFrame, folder: str, key: str, buckets: int) -> BucketLayout:
    """Write one sorted file per bucket, storing rows with a hot or null key separately.

    A key is hot if its row count exceeds the average bucket size, so there are fewer than `buckets` hot keys.
    """
    key_counts = aggregate(df, [quoted(key)], "count(*) AS _rows").filter(
        f"{quoted(key)} IS NOT NULL"
    )
    hot_keys = key_counts.filter(f"_rows > {max(df.count() // buckets, 1)}").collect()
    layout = BucketLayout(key, buckets, sorted(row[0] for row in hot_keys))
    bucketed_path, skewed_path = (
        f"{folder}/{subfolder}" for subfolder in BUCKET_SUBFOLDERS
    )
    df.filter(layout.is_crowded).hint("rebalance").write.parquet(skewed_path)
    repartitioned_df = df.filter(f"NOT {layout.is_crowded}").repartition(
        buckets, quoted(key)
    )
    _save_bucketed_table(repartitioned_df, bucketed_path, key, buckets)
    return layout


def read_buckets(
    spark: SparkSession, folder: str, schema: Schema, layout: BucketLayout
) -> Bucketed:
    """Read a table that `write_buckets` wrote to `folder`, possibly in another session."""
    bucketed_path, skewed_path = (
        f"{folder}/{subfolder}" for subfolder in BUCKET_SUBFOLDERS
    )
    bucketed_df = open_buckets(spark, bucketed_path, schema, layout.key, layout.buckets)
    return Bucketed(
        bucketed_df, spark.read.schema(to_ddl(schema)).parquet(skewed_path), layout
    )


def write_blocks(df: DataFrame, folder: str, key: str, num_blocks: int) -> int:
    """Write `df` bucketed by its partition number column `key`, without a shuffle. Return the bucket count."""
    buckets = min(num_blocks * _BUCKETS_PER_BLOCK, _MAX_BUCKETS)
    _save_bucketed_table(df, folder, key, buckets)
    return buckets


def open_buckets(
    spark: SparkSession, folder: str, schema: Schema, key: str, buckets: int
) -> DataFrame:
    """Read a folder of bucket files as a bucketed table, so Spark knows that rows are co-located by key."""
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"""
            CREATE TABLE {name} ({to_ddl(schema)}) USING parquet
            CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {buckets} BUCKETS LOCATION {literal(folder)}"""
        )
        return spark.table(name).select("*")


def _save_bucketed_table(df: DataFrame, folder: str, key: str, buckets: int) -> None:
    writer = df.write.bucketBy(buckets, key).sortBy(key)
    with _temporary_table_name(df.sparkSession) as name:
        writer.saveAsTable(
            name,
            format="parquet",
            path=folder,
            compression=get_parquet_codec(df.sparkSession),
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps its files.
    """
    name = f"careloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
