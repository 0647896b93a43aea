"""K-means clustering of embeddings in exact integer arithmetic, so results are independent of partitioning.

Vectors are materialized with their apexes (`careloom.llm.simplex`). In each pass, every task assigns its own vectors
and emits one partial sum per centroid, so vectors are never shuffled, regardless of cluster size.

Distance bounds are tightest for centroids near the simplex, so pivots are chosen from the centroids. The cache is
rebuilt once the centroids have moved far enough that new apexes cost less than the distance computations they save.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careloom.functions.sql import is_finite
from careloom.llm.arrays import byte_view, binary_from_offsets, find_run_boundaries
from careloom.llm.batches import add_computed_columns, map_batches, slice_batches
from careloom.llm.simplex import Simplex, to_exact_dtype, squared_distances
from careloom.operators.frames import aggregate, create_literal_df
from careloom.runtime import materialize, new_scratch_path, scratch_space

# Centroids are serialized with every task, so cap their size at 128 MB.
_MAX_COMPONENTS = 1 << 24
_BOUNDS_PER_BATCH = 1 << 20
_SLICE_BYTES = 2 << 20
_CANDIDATES_PER_PIVOT = 4
# New apexes also become stale, so they save only about half of the distance computations.
_NEW_APEX_MARGIN = 2
_SUMS_SCHEMA = "cluster int, component int, total decimal(38, 0)"


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments and per-cluster statistics.

    `members` has `vec_id`, `cluster` and the squared `distance` to that cluster's centroid.
    `clusters` has one row per `cluster` with its `centroid`, `size` and `inertia` (the sum of those distances).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    embeddings: DataFrame,
    dimensions: int,
    clusters: int,
    *,
    passes: int = 10,
    scale: int = 1024,
    seed: int = 0,
    pivots: int = 24,
    start: DataFrame | None = None,
) -> ClusteringResult:
    """Run Lloyd's algorithm on the `embedding` column, quantizing each component x to floor(`scale` * x).

    The initial centroids are the vectors with the smallest SHA-256 of `seed:vec_id`, in hash order. Each pass
    assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each centroid to the
    floored mean of its vectors. Empty clusters keep their centroid. A final assignment follows the last pass.
    `pivots` caps the number of pivots and only affects how many distance computations are pruned.

    To warm-start, pass the `clusters` table of an earlier run with the same `scale` as `start`. This resumes
    that run or, with zero passes, assigns new vectors to its clusters.

    Vectors are dropped if they are null, have a length other than `dimensions`, or contain a null or non-finite
    component. Duplicate rows are all counted. During initialization, null ids sort last and duplicate ids are
    ordered by vector. Too few vectors yield fewer centroids, and no vectors yield two empty tables. Components
    are clamped to the BIGINT range, and a distance or inertia that overflows it is null. Other columns are ignored.
    """
    if min(dimensions, clusters, pivots) < 1 or clusters * dimensions > _MAX_COMPONENTS:
        raise ValueError(
            f"There must be a pivot, and the centroids must have 1 to {_MAX_COMPONENTS} components."
        )
    spark = embeddings.sparkSession
    is_valid = f"size(embedding) = {dimensions} AND forall(embedding, x -> {is_finite('double(x)')})"
    vectors_df = embeddings.filter(is_valid).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )
    if start is None:
        hash_order = expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last()
        init_rows = (
            vectors_df.orderBy(hash_order, "vector").select("vector").take(clusters)
        )
    else:
        init_rows = (
            start.orderBy("cluster")
            .selectExpr("cluster", "centroid AS vector")
            .take(clusters + 1)
        )
        shapes = [(row.cluster, len(row.vector or ())) for row in init_rows]
        if not init_rows or shapes != [
            (cluster, dimensions) for cluster in range(min(len(init_rows), clusters))
        ]:
            raise ValueError(
                f"Start from 1 to {clusters} centroids of {dimensions} components, numbered from 0."
            )
    centroids = np.array([row.vector for row in init_rows], np.int64)
    path = new_scratch_path(spark)
    members_df = vectors_df.selectExpr(
        "vec_id", "0 AS cluster", "0L AS distance"
    ).limit(0)
    if init_rows:
        with scratch_space(spark):
            cache = _ApexCache(vectors_df, _build_simplex(pivots, centroids))
            for passes_left in range(passes, 0, -1):
                prev_centroids, (centroids, distances_per_vector) = (
                    centroids,
                    cache.means(centroids),
                )
                if (prev_centroids == centroids).all():
                    break
                simplex = _build_simplex(pivots, centroids, prev_centroids)
                if distances_per_vector * passes_left > _NEW_APEX_MARGIN * len(
                    simplex.pivots
                ):
                    cache = _ApexCache(vectors_df, simplex)
            cache.assign(centroids).write.parquet(path)
        members_df = spark.read.schema(members_df.schema).parquet(path)

    inertia_expr = "IF(count(distance) = count(*), try_sum(distance), NULL) AS inertia"
    centroids_df = create_literal_df(
        spark,
        enumerate(centroids.tolist()),
        {"cluster": "int", "centroid": "array<bigint>"},
    )
    stats_df = centroids_df.join(
        aggregate(members_df, ["cluster"], "count(*) AS size", inertia_expr),
        "cluster",
        "left",
    )
    fill_exprs = "coalesce(size, 0) AS size", "IF(size IS NULL, 0, inertia) AS inertia"
    return ClusteringResult(
        members_df, materialize(stats_df.selectExpr("cluster", "centroid", *fill_exprs))
    )


def _build_simplex(pivots: int, *centroid_sets: np.ndarray) -> Simplex:
    return Simplex.span(
        np.vstack(
            [centroids[: _CANDIDATES_PER_PIVOT * pivots] for centroids in centroid_sets]
        ),
        pivots,
    )


class _ApexCache:
    """Materialized vectors, each packed with its apex into a single binary value."""

    def __init__(self, vectors_df: DataFrame, simplex: Simplex):
        num_pivots, dimensions = simplex.pivots.shape
        dtype = np.dtype(
            [("vector", np.int64, (dimensions,)), ("apex", np.float64, (num_pivots,))]
        )

        def pack_points(vectors: pa.Array) -> list[pa.Array]:
            points = np.empty(len(vectors), dtype)
            points["vector"] = vectors.flatten().to_numpy().reshape(-1, dimensions)
            points["apex"] = simplex.apexes(points["vector"])
            return [
                binary_from_offsets(
                    points.view(np.uint8), dtype.itemsize * np.arange(len(vectors) + 1)
                ).cast(pa.binary())
            ]

        self._simplex, self._layout = simplex, dtype
        self._points = materialize(
            add_computed_columns(
                vectors_df, "vector", pack_points, {"point": "binary"}, ["vec_id"]
            )
        )

    def means(self, centroids: np.ndarray) -> tuple[np.ndarray, float]:
        """Run one pass and return the updated centroids and the mean number of exact distances computed per vector."""
        simplex = self._simplex
        dtype = self._layout
        slice_bytes = self._slice_bytes(centroids)
        # Two extra components hold the vector count and the number of distance computations.
        shape = len(centroids), centroids.shape[1] + 2

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, object)
            for batch in slice_batches(batches, slice_bytes):
                points = byte_view(batch["point"])[0].view(dtype)
                labels, num_distances = simplex.nearest(
                    points["vector"], points["apex"], centroids
                )
                order = labels.argsort()
                offsets = find_run_boundaries(labels[order])
                sums = np.add.reduceat(
                    to_exact_dtype(points["vector"][order]), offsets[:-1]
                )
                totals[labels[order[offsets[:-1]]], :-1] += np.column_stack(
                    [sums, np.diff(offsets)]
                )
                totals[0, -1] += num_distances
            indices = np.nonzero(totals)
            columns = [
                *(axis.astype(np.int32) for axis in indices),
                pa.array(totals[indices].tolist(), pa.decimal128(38)),
            ]
            yield pa.record_batch(columns, names=["cluster", "component", "total"])

        totals = np.zeros(shape, object)
        partial_df = map_batches(
            self._points.select("point"), sum_partition, _SUMS_SCHEMA
        )
        for cluster, component, total in aggregate(
            partial_df, ["cluster", "component"], "sum(total)"
        ).collect():
            totals[cluster, component] = int(total)
        sums, counts, num_distances = np.split(totals, [-2, -1], axis=1)
        means = np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
            np.int64
        )
        return means, num_distances.sum() / counts.sum()

    def assign(self, centroids: np.ndarray) -> DataFrame:
        """Return each `vec_id` with its nearest `cluster` and the squared `distance` to that centroid."""
        simplex, dtype = self._simplex, self._layout

        def assign_batch(packed: pa.Array) -> list[pa.Array | np.ndarray]:
            points = byte_view(packed)[0].view(dtype)
            labels, _ = simplex.nearest(points["vector"], points["apex"], centroids)
            distances = squared_distances(points["vector"], centroids[labels])
            overflow = distances > np.iinfo(np.int64).max
            return [
                labels.astype(np.int32),
                pa.array(
                    np.where(overflow, 0, distances).astype(np.int64), mask=overflow
                ),
            ]

        new_columns = {"cluster": "int", "distance": "bigint"}
        return add_computed_columns(
            self._points,
            "point",
            assign_batch,
            new_columns,
            ["vec_id"],
            self._slice_bytes(centroids),
        )

    def _slice_bytes(self, centroids: np.ndarray) -> int:
        return min(
            _SLICE_BYTES,
            self._layout.itemsize * (1 + _BOUNDS_PER_BATCH // len(centroids)),
        )
