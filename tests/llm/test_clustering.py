"""Test simplex bounds against exact distances, and clustering against Lloyd's algorithm in integer arithmetic."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from careloom.llm import jobs
from careloom.llm.clustering import cluster_vectors
from careloom.llm.simplex import Simplex
from tests.llm.texts import read_sample_rows
from tests.support import to_multiset, sample_data_path


def squared_distance(left: list[int], right: list[int]) -> int:
    return sum((x - y) ** 2 for x, y in zip(left, right))


def nearest(vector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    return min(
        (squared_distance(vector, centroid), cluster)
        for cluster, centroid in enumerate(centroids)
    )[::-1]


def reference_kmeans(
    rows: list[tuple], k: int, iterations: int, seed: int
) -> tuple[list[tuple], list[list[int]]]:
    """Run Lloyd's algorithm and return the (id, cluster, squared distance) assignments and the centroids."""
    vectors = [
        (vec_id, [math.floor(1024 * value) for value in embedding])
        for vec_id, embedding in rows
    ]
    shuffled = sorted(
        (
            vec_id is None,
            (
                ""
                if vec_id is None
                else hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest()
            ),
            vector,
        )
        for vec_id, vector in vectors
    )
    centroids = [vector for *_, vector in shuffled[:k]]
    for _ in range(iterations):
        labels = [nearest(vector, centroids)[0] for _, vector in vectors]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (vec_id, *nearest(vector, centroids)) for vec_id, vector in vectors
    ], centroids


def make_embeddings_df(spark, rows: list[tuple]):
    vec_ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(vec_ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


components = st.one_of(
    st.integers(-2, 2), st.integers(-1000, 1000), st.integers(-(2**63), 2**63 - 1)
)


@settings(deadline=None, max_examples=400)
@given(
    arrays(
        np.int64, st.tuples(st.integers(6, 14), st.integers(1, 5)), elements=components
    ),
    st.integers(1, 6),
)
def test_bounds_hold_and_never_prune_nearest_centroid(vectors, num_pivots):
    simplex = Simplex.span(vectors[:6], num_pivots)
    centroids = vectors[-5:]
    apexes = simplex.apexes(vectors)
    lower, upper = simplex.bounds(apexes, simplex.apexes(centroids))
    distances = np.array(
        [
            [math.sqrt(squared_distance(v, c)) for c in centroids.tolist()]
            for v in vectors.tolist()
        ]
    )
    assert (lower <= distances).all() and (distances <= upper).all()
    labels, _ = simplex.nearest(vectors, apexes, centroids)
    assert labels.tolist() == [
        nearest(vector, centroids.tolist())[0] for vector in vectors.tolist()
    ]


def test_bounds_prune_most_distance_computations_for_separated_clusters():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (20, 64))
    vectors = centroids[rng.integers(20, size=2000)] + rng.integers(
        -200, 200, (2000, 64)
    )
    simplex = Simplex.span(vectors[:96], 24)
    labels, num_computed = simplex.nearest(vectors, simplex.apexes(vectors), centroids)
    assert (
        labels == np.square(vectors[:, None] - centroids).sum(axis=2).argmin(axis=1)
    ).all()
    assert num_computed < len(vectors) / 10


def test_job_matches_reference_kmeans_on_sample_data(spark):
    members, centroids = reference_kmeans(
        read_sample_rows("embeddings", "vec_id", "embedding"), 8, 10, 3
    )
    inertias = [
        sum(dist for _, label, dist in members if label == cluster)
        for cluster in range(8)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    result = jobs.cluster_embeddings(spark, sample_data_path("sf0.01"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert to_multiset(result) == to_multiset(
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [(vec_id, [1.0, 1.0]) for vec_id in range(6)]
    valid_rows += [*[(6, [-0.0001, 0.5])] * 2, (None, [3.0, 1.0]), (7, [2.0, 1.0])]
    invalid_rows = [
        (8, None),
        (9, []),
        (10, [1.0]),
        (11, [1.0, None]),
        (12, [math.nan, 0.0]),
        (13, [0.0, -math.inf]),
    ]
    df = make_embeddings_df(spark, valid_rows + invalid_rows).selectExpr(
        "*", "0 AS cluster", "0 AS vector", "0 AS point"
    )
    result = cluster_vectors(df, 2, 4, passes=3)
    members, centroids = reference_kmeans(valid_rows, 4, 3, 0)
    assert to_multiset(result.members) == to_multiset(members)
    cluster_rows = sorted(result.clusters.collect())
    assert [row.centroid for row in cluster_rows] == centroids
    assert (0, 0) in [(row.size, row.inertia) for row in cluster_rows]


def test_large_components_do_not_lose_precision(spark):
    rows = [(1, [1e15, 0.0]), (2, [1e15, 0.5]), (3, [-1e15, 0.25]), (4, [0.0, 0.0])]
    for k in (1, 3, 9):
        members = cluster_vectors(
            make_embeddings_df(spark, rows), 2, k, passes=2
        ).members
        expected = reference_kmeans(rows, k, 2, 0)[0]
        assert to_multiset(members) == to_multiset(
            (vec_id, cluster, dist if dist < 2**63 else None)
            for vec_id, cluster, dist in expected
        )


def test_empty_table(spark, small, tmp_path):
    jobs.read_table(spark, small, "embeddings").limit(0).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert jobs.cluster_embeddings(spark, str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="components"):
        jobs.cluster_embeddings(spark, small, clusters=0)


def test_saved_centroids_resume_training_and_assign_new_vectors(spark, small, tmp_path):
    path = str(tmp_path / "centroids")
    rows = read_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.001")
    jobs.cluster_embeddings(spark, small, passes=1, target=path)
    resumed = jobs.cluster_embeddings(spark, small, passes=2, start=path)
    assert to_multiset(resumed.select("vec_id", "cluster", "distance")) == to_multiset(
        reference_kmeans(rows, 8, 3, 3)[0]
    )

    saved_df = spark.read.parquet(path)
    centroids = reference_kmeans(rows, 8, 1, 3)[1]
    new_vectors = [[-value for value in centroid] for centroid in centroids[:3]]
    df = make_embeddings_df(
        spark,
        list(enumerate([value / 1024 for value in vector] for vector in new_vectors)),
    )
    assigned = cluster_vectors(df, 64, 8, passes=0, start=saved_df)
    assert to_multiset(assigned.members) == to_multiset(
        (vec_id, *nearest(vector, centroids))
        for vec_id, vector in enumerate(new_vectors)
    )
    for dimensions, k, initial_df in [
        (63, 8, saved_df),
        (64, 7, saved_df),
        (64, 8, saved_df.filter("cluster != 2")),
    ]:
        with pytest.raises(ValueError, match="Start from"):
            cluster_vectors(df, dimensions, k, start=initial_df)
