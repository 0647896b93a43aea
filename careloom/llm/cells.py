"""Approximate cosine similarity search using an inverted file (IVF) index.

Vectors are grouped into cells by spherical k-means, and each query is compared against only a few cells. Similar
vectors rarely share their nearest cell, so each vector is assigned to many cells and each query probes several.
The number of cells grows with the number of vectors, so the comparisons per query stay roughly constant.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from careloom.llm.arrays import lengths_to_offsets, find_run_boundaries
from careloom.llm.latent import normalize_rows

_DIRECTIONS_PER_CELL = 48
_CELLS_PER_DIRECTION = 16
_FIT_ITERATIONS = 3
_COSINES_PER_BATCH = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class CellIndex:
    """An index of unit `vectors`, each with the minimum cosine similarity a query needs to match it.

    If probing `probes` cells would not save any comparisons, the index uses a single cell and the search is exact.
    """

    def __init__(self, vectors: np.ndarray, min_cosines: np.ndarray, probes: int):
        self._directions = vectors
        self._least_cosines = min_cosines
        self._probes = probes
        num_cells = len(vectors) // _DIRECTIONS_PER_CELL
        self._centres = (
            _fit_centroids(vectors, num_cells)
            if num_cells > _CELLS_PER_DIRECTION * probes
            else vectors[:1]
        )
        assignments = _nearest_centroids(vectors, self._centres, _CELLS_PER_DIRECTION)
        self._members = (
            assignments.argsort(axis=None, kind="stable") // assignments.shape[1]
        ).astype(np.int32)
        self._bounds = lengths_to_offsets(
            np.bincount(assignments.ravel(), minlength=len(self._centres))
        )

    def close_pairs(self, queries: np.ndarray) -> Iterator[Pairs]:
        """Yield matches for unit `queries` as (query indices, vector indices, cosines), in batches of bounded size.

        A pair found in several cells may appear in more than one batch.
        """
        matches, num_matches = [], 0
        for query_ids, members in self._meetings(queries):
            cosines = queries[query_ids] @ self._directions.take(members, axis=0).T
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= self._least_cosines[members]), len(members)
            )
            matches.append((query_ids[rows], members[columns], cosines[rows, columns]))
            if (num_matches := num_matches + len(rows)) >= _COSINES_PER_BATCH:
                yield self._distinct(matches)
                matches, num_matches = [], 0
        if num_matches:
            yield self._distinct(matches)

    def _meetings(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of the queries that probe each cell, in batches, with that cell's vector indices."""
        if not len(self._directions):
            return
        probed_cells = _nearest_centroids(queries, self._centres, self._probes)
        order = probed_cells.argsort(axis=None, kind="stable")
        cell_ids = probed_cells.ravel()[order]
        query_ids = order // probed_cells.shape[1]
        for start, end in pairwise(find_run_boundaries(cell_ids)):
            members = self._members[
                self._bounds[cell_ids[start]] : self._bounds[cell_ids[start] + 1]
            ]
            if len(members):
                batch_size = 1 + _COSINES_PER_BATCH // len(members)
                yield from (
                    (query_ids[i : min(i + batch_size, end)], members)
                    for i in range(start, end, batch_size)
                )

    def _distinct(self, matches: list[Pairs]) -> Pairs:
        query_ids, vector_ids, cosines = map(np.concatenate, zip(*matches))
        unique_indices = np.unique(
            query_ids * len(self._directions) + vector_ids, return_index=True
        )[1]
        return (
            query_ids[unique_indices],
            vector_ids[unique_indices].astype(np.int64),
            cosines[unique_indices],
        )


def _fit_centroids(vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit spherical k-means, seeding at even intervals of the sorted vectors to avoid depending on input order."""
    vectors = vectors[np.lexsort(vectors.T[:2])]
    centroids = vectors[np.arange(num_cells) * len(vectors) // num_cells]
    for _ in range(_FIT_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(vectors, centroids, 1)[:, 0], vectors)
        centroids = normalize_rows(sums)
    return centroids


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return each vector's top `k` centroid indices by cosine, or only index 0 with fewer than two centroids."""
    if len(centroids) < 2:
        return np.zeros((len(vectors), 1), np.int32)
    nearest = np.empty((len(vectors), k), np.int32)
    batch_size = 1 + _COSINES_PER_BATCH // (4 * len(centroids))
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ centroids.T
        for centroid_ids in nearest[start : start + batch_size].T:
            centroid_ids[:] = cosines.argmax(axis=1)
            cosines[np.arange(len(centroid_ids)), centroid_ids] = -np.inf
    return nearest
