"""Nearest-centroid search by n-simplex projection (Connor, Vadicamo and Rabitti, 2017).

The distances between n pivots define a simplex. A vector's distances to the pivots then define an apex above
it: n - 1 coordinates in the simplex's own space and an altitude. The distance between two apexes is a lower
bound on the distance between their vectors, and reflecting one apex across the base gives an upper bound.
The bounds are used only to prune centroids; remaining candidates are compared in exact integer arithmetic.
"""

from dataclasses import dataclass

import numpy as np

# Minimum altitude of a new pivot, as a fraction of the simplex size, to justify an extra dimension.
_MIN_ALTITUDE = 0.01
# Well above the relative error of a sum of squares in double precision.
_ROUNDING_TOLERANCE = 1e-12
_INT64_SAFE_LIMIT = 1 << 62


def to_exact_dtype(vectors: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Upcast integer vectors if squared distances among them or to `others` could overflow int64."""
    max_abs = max(
        max(int(array.max(initial=0)), -int(array.min(initial=0)))
        for array in (vectors, *others)
    )
    return (
        vectors
        if vectors.shape[1] * (2 * max_abs) ** 2 < _INT64_SAFE_LIMIT
        else vectors.astype(object)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return exact row-wise squared distances. `right` may also be a single vector."""
    differences = to_exact_dtype(left, right) - right
    return (differences * differences).sum(axis=1)


@dataclass(frozen=True)
class Simplex:
    """The `pivots` and their lower-triangular coordinate matrix `base`. The first pivot is the origin."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def span(cls, candidates: np.ndarray, max_pivots: int) -> "Simplex":
        """Build a simplex from the first candidate by greedily adding the one with the highest altitude."""
        simplex = cls(candidates[:1], np.zeros((0, 0)))
        while len(simplex.pivots) < max_pivots:
            apexes = simplex.apexes(candidates)
            pivot_idx = apexes[:, -1].argmax()
            if apexes[pivot_idx, -1] <= _MIN_ALTITUDE * simplex._size:
                break
            base = np.vstack(
                [np.pad(simplex.base, ((0, 0), (0, 1))), apexes[pivot_idx]]
            )
            simplex = cls(np.vstack([simplex.pivots, candidates[pivot_idx]]), base)
        return simplex

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Project each vector to its apex using only its distances to the pivots. The last column is the altitude."""
        sq_distances = np.column_stack(
            [squared_distances(vectors, pivot) for pivot in self.pivots]
        ).astype(np.float64)
        dot_products = (
            sq_distances[:, :1] + np.square(self.base).sum(axis=1) - sq_distances[:, 1:]
        ) / 2
        projections = np.linalg.solve(self.base, dot_products.T).T
        return np.column_stack(
            [
                projections,
                np.sqrt(
                    (sq_distances[:, 0] - np.square(projections).sum(axis=1)).clip(0)
                ),
            ]
        )

    def bounds(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the true distance for every pair of left and right apexes."""
        base_term = (
            np.square(left).sum(axis=1)[:, None]
            + np.square(right).sum(axis=1)
            - 2 * left[:, :-1] @ right[:, :-1].T
        )
        altitude_term = 2 * np.outer(left[:, -1], right[:, -1])
        tolerance = self._slack(left)[:, None] + self._slack(right)
        return (
            np.sqrt((base_term - altitude_term).clip(0)) - tolerance,
            np.sqrt((base_term + altitude_term).clip(0)) + tolerance,
        )

    def nearest(
        self, vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return each vector's nearest centroid (lowest index on ties) and the number of exact distances computed.

        A centroid is pruned if its lower bound exceeds another's upper bound. If several remain, the exact
        distance to the one with the smallest lower bound is used to prune further.
        """
        lower, upper = self.bounds(apexes, self.apexes(centroids))
        labels = lower.argmin(axis=1)
        ambiguous_idx = np.flatnonzero(
            (lower <= upper.min(axis=1, keepdims=True)).sum(axis=1) > 1
        )
        initial_distances = squared_distances(
            vectors[ambiguous_idx], centroids[labels[ambiguous_idx]]
        )
        is_candidate = (
            lower[ambiguous_idx]
            <= np.sqrt(initial_distances.astype(np.float64))[:, None]
        )
        is_candidate[np.arange(len(ambiguous_idx)), labels[ambiguous_idx]] = False
        rows, candidates = np.nonzero(is_candidate)
        candidate_distances = squared_distances(
            vectors[ambiguous_idx[rows]], centroids[candidates]
        )

        distance_matrix = np.repeat(
            initial_distances.astype(
                np.result_type(initial_distances, candidate_distances)
            )[:, None]
            + 1,
            len(centroids),
            axis=1,
        )
        (
            distance_matrix[np.arange(len(ambiguous_idx)), labels[ambiguous_idx]],
            distance_matrix[rows, candidates],
        ) = (initial_distances, candidate_distances)
        labels[ambiguous_idx] = distance_matrix.argmin(axis=1)
        return labels, len(initial_distances) + len(candidate_distances)

    @property
    def _size(self) -> float:
        return float(np.abs(self.base).max(initial=0))

    def _slack(self, apexes: np.ndarray) -> np.ndarray:
        """Bound each apex's rounding error. Near zero altitude, it grows as the square root of the projection error."""
        radii = np.linalg.norm(apexes, axis=1)
        min_singular_value = np.linalg.svd(self.base, compute_uv=False).min(
            initial=np.inf
        )
        projection_error = _ROUNDING_TOLERANCE * (
            radii + (radii + self._size) ** 2 * self._size / min_singular_value**2
        )
        return projection_error + np.sqrt(
            projection_error * (2 * radii + projection_error)
        )
