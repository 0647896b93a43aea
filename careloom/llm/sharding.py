"""Write a corpus as equal-sized shards, each covering one bounding box of the metadata space.

A k-d tree (`careloom.llm.kd_tree`) is built from a narrow table of sizes and coordinates. Each document is
then assigned to a leaf independently, so its text is shuffled only once, directly to its output file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from careloom.functions.sql import is_finite, literal, quoted
from careloom.llm.kd_tree import MAX_KEY, KdTree, build_tree
from careloom.llm.sieve import split_by_bloom_filter
from careloom.operators.frames import aggregate
from careloom.operators.joins import lookup_join, get_shuffle_partitions
from careloom.runtime import materialize, scratch_space

# A document's text as bytes, and its size including a separator.
TEXT_BYTES_EXPR = "CAST(coalesce(CAST(text AS STRING), '') AS BINARY)"
SIZE_EXPR = f"length({TEXT_BYTES_EXPR}) + 1L"

_GRID_STEPS = 1 << 30
_SORT_KEY_BITS = 31


def write_shards(
    docs: DataFrame,
    output_path: str,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    file_bytes: int = 32 << 20,
) -> DataFrame:
    """Write `docs` to `shards` shards (by default, derived from `target_bytes`) and return the written rows.

    The result has the input columns plus `slot` and `shard`, which replace input columns of the same name.
    `slot` is a zero-based row number within the shard, in a deterministic pseudo-random order. The new
    directory `output_path` contains `documents/shard=N`, in files of up to roughly `file_bytes`, and a
    `manifest` with one row per file.

    `dimensions` are SQL expressions. Numbers, dates and timestamps are positioned by value and other types by
    hash. Each dimension is min-max scaled over the corpus so that widths are comparable. Nulls and non-finite
    values sort first. Ties are broken by a hash of the text, so one source may span many shards.

    If the shard count is a power of two, shard sizes differ from the mean by at most the largest document's
    size (`SIZE_EXPR`); otherwise by at most twice that. Duplicate texts are treated as one point at their
    minimum coordinates and so share a shard, unless their combined size exceeds the largest document's and
    a median split falls among them.

    Null text is treated as empty, and texts are never split. Null ids and duplicate rows are written as usual,
    but rows with the same id and text always stay together and count as one document of their combined size.
    Small inputs may leave some shards empty, and an empty input produces no document files.
    """
    if not dimensions:
        raise ValueError("Name at least one dimension.")
    spark = docs.sparkSession
    data_types = (field.dataType for field in docs.selectExpr(*dimensions).schema)
    doc_columns = [
        quoted(name) for name in docs.columns if name.lower() not in ("slot", "shard")
    ]
    packed_df = docs.selectExpr(
        f"struct({', '.join(doc_columns)}) AS document",
        f"{SIZE_EXPR} AS weight",
        f"xxhash64({TEXT_BYTES_EXPR}) & {MAX_KEY} AS family",
        f"xxhash64(doc_id) & {MAX_KEY} AS id_hash",
        f"array({', '.join(map(_to_numeric_expr, dimensions, data_types))}) AS values",
    )
    with scratch_space(spark):
        metadata_df = materialize(packed_df.drop("document"))
        min_expr, max_expr = (
            _aggregate_per_axis(agg_func, len(dimensions))
            for agg_func in ("min", "max")
        )
        weight_exprs = (
            "coalesce(sum(weight), 0) AS total",
            "coalesce(max(weight), 0) AS largest",
        )
        corpus_stats = aggregate(
            metadata_df,
            [],
            *weight_exprs,
            f"{min_expr} AS lows",
            f"{max_expr} AS highs",
        ).first()
        duplicate_groups = aggregate(
            metadata_df,
            ["family"],
            "count(*) AS copies",
            "sum(weight) AS joint",
            f"{min_expr} AS corner",
        )
        duplicate_groups = materialize(duplicate_groups.filter("copies > 1"))

        num_shards = (
            max(1, -(-corpus_stats.total // target_bytes)) if shards is None else shards
        )
        points = materialize(_as_points(metadata_df, duplicate_groups, corpus_stats))
        tree = build_tree(points, len(dimensions), num_shards)
        files_per_shard = max(
            -(-corpus_stats.total // (num_shards * file_bytes)),
            -(-get_shuffle_partitions(docs) // num_shards),
        )
        _build_manifest(_assign_files(points, tree, files_per_shard)).write.parquet(
            f"{output_path}/manifest"
        )

        slot_offsets = spark.read.parquet(f"{output_path}/manifest").select(
            "file", "first_slot"
        )
        assigned_df = _assign_files(
            _as_points(packed_df, duplicate_groups, corpus_stats), tree, files_per_shard
        )
        partitioned_df, slot_offsets = (
            df.repartitionById(num_shards * files_per_shard, "file")
            for df in (assigned_df, slot_offsets)
        )
        slot_expr = "first_slot + row_number() OVER (PARTITION BY shard, file ORDER BY lot, id_hash, family) - 1 AS slot"
        output_df = partitioned_df.join(slot_offsets, "file", "left").selectExpr(
            "document.*", slot_expr, "shard"
        )
        output_df.write.partitionBy("shard").parquet(f"{output_path}/documents")
    return spark.read.schema(output_df.schema).parquet(f"{output_path}/documents")


def _to_numeric_expr(dimension: str, kind: DataType) -> str:
    if isinstance(kind, NumericType):
        return f"IF({is_finite(f'double({dimension})')}, double({dimension}), NULL)"
    if isinstance(kind, DateType | TimestampType | TimestampNTZType):
        return f"double(timestamp({dimension}))"
    return f"IF(({dimension}) IS NULL, NULL, double(xxhash64({dimension})))"


def _aggregate_per_axis(agg_func: str, num_axes: int) -> str:
    return (
        f"array({', '.join(f'{agg_func}(values[{axis}])' for axis in range(num_axes))})"
    )


def _as_points(
    df: DataFrame, duplicate_groups: DataFrame, corpus_stats: Row
) -> DataFrame:
    """Add the `position` and `member` columns used by the k-d tree. Only possible duplicates are joined."""
    candidate_df, unique_df = split_by_bloom_filter(df, duplicate_groups, "family")
    joined_df = lookup_join(
        candidate_df, duplicate_groups, ["family"], "left"
    ).unionByName(unique_df, allowMissingColumns=True)
    coordinates = []
    for axis, (low, high) in enumerate(zip(corpus_stats.lows, corpus_stats.highs)):
        # Halve both operands, because the difference of two doubles can overflow.
        offset, width = (
            f"{end} / 2 - {literal(low)} / 2"
            for end in (f"nvl(corner, values)[{axis}]", literal(high))
        )
        coordinates.append(
            f"coalesce(1 + bigint(try_divide({offset}, {width}) * {_GRID_STEPS}), 0)"
        )
    return joined_df.selectExpr(
        *df.drop("values").columns,
        f"array({', '.join(coordinates)}) AS position",
        f"IF(joint > {corpus_stats.largest}, id_hash, 0) AS member",
    )


def _assign_files(points: DataFrame, tree: KdTree, files_per_shard: int) -> DataFrame:
    """Add each point's `shard`, its sort key within the shard (`lot`), and its `file`, which covers a key range."""
    sort_key = expr(
        f"shiftrightunsigned(xxhash64(id_hash, family), {64 - _SORT_KEY_BITS}) AS lot"
    )
    sharded_df = points.select(
        "*", explode(array(tree.leaf())).alias("shard"), sort_key
    ).drop("position", "member")
    return sharded_df.selectExpr(
        "*",
        f"int(shard * {files_per_shard} + shiftright(lot * {files_per_shard}, {_SORT_KEY_BITS})) AS file",
    )


def _build_manifest(assigned_df: DataFrame) -> DataFrame:
    file_stats = aggregate(
        assigned_df, ["shard", "file"], "count(*) AS n_rows", "sum(weight) AS n_bytes"
    )
    return file_stats.selectExpr(
        "*",
        "sum(n_rows) OVER (PARTITION BY shard ORDER BY file) - n_rows AS first_slot",
    )
