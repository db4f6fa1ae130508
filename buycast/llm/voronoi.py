"""Voronoi partitioning for the nearest-neighbour join: pivots, cells and per-cell search radii.

Distance bounds require a metric, which the inner product is not. Candidates are therefore lifted
onto the unit sphere with an extra coordinate, and queries are normalised. For a given query, a
smaller distance is then equivalent to a larger inner product (Neyshabur and Srebro, 2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Allows for floating-point error in distances, so that tied candidates are never pruned.
_DISTANCE_TOLERANCE = 1e-5


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padding them to ``width``."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.linalg.norm(matrix.astype(float), axis=1)


def lift_queries(queries: np.ndarray) -> np.ndarray:
    """Normalise queries and append a zero coordinate. Zero vectors stay at the origin."""
    return np.pad(queries / np.maximum(norms(queries), 1)[:, None], ((0, 0), (0, 1)))


def lift_candidates(candidates: np.ndarray, max_norm: float) -> np.ndarray:
    """Lift candidates onto the unit sphere, given the largest candidate norm."""
    scaled = candidates / max(max_norm, 1)
    return np.column_stack((scaled, np.sqrt(np.maximum(1 - norms(scaled) ** 2, 0))))


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between points (rows) and pivots (columns)."""
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class SearchSpace:
    """The vector dimension, the largest candidate norm and the lifted pivots."""

    width: int
    longest: float
    pivots: np.ndarray

    def from_queries(self, vectors: pa.Array) -> np.ndarray:
        """Return the distance from each query vector to each pivot."""
        return distances(lift_queries(as_matrix(vectors, self.width)), self.pivots)

    def from_candidates(self, vectors: pa.Array) -> np.ndarray:
        """Return the distance from each candidate vector to each pivot."""
        lifted = lift_candidates(as_matrix(vectors, self.width), self.longest)
        return distances(lifted, self.pivots)


@dataclass(frozen=True)
class Groups:
    """The assignment of cells to query groups, and each cell's search radius (``reach``).

    Cell ``c`` belongs to ``n_groups[c]`` consecutive groups starting at ``first_group[c]``. A cell
    with no queries has no group, and a cell that exceeds the group capacity spans several.
    """

    reach: np.ndarray
    first_group: np.ndarray
    n_groups: np.ndarray

    @classmethod
    def of(
        cls,
        space: SearchSpace,
        counts: np.ndarray,
        radii: np.ndarray,
        kth_distances: np.ndarray,
        capacity: int,
    ) -> "Groups":
        """Pack neighbouring cells into groups of up to ``capacity`` queries, using cell statistics.

        A query lies within its cell's radius of the pivot, and k candidates lie within
        ``kth_distances`` of the pivot. Its neighbours are therefore within radius +
        ``kth_distances`` of the query, and within 2 * radius + ``kth_distances`` of the pivot.
        """
        first_group = np.zeros(len(counts), np.int64)
        n_groups = -(-counts // capacity)
        unassigned, next_group = np.flatnonzero(counts), 0
        while len(unassigned):
            seed_cell = unassigned[0]
            other_cells = unassigned[1:]
            seed_distances = distances(
                space.pivots[other_cells], space.pivots[[seed_cell]]
            )[:, 0]
            unassigned = np.append(
                seed_cell, other_cells[np.argsort(seed_distances, kind="stable")]
            )
            n_cells = max(
                np.searchsorted(np.cumsum(counts[unassigned]), capacity, "right"), 1
            )
            first_group[unassigned[:n_cells]] = next_group
            unassigned = unassigned[n_cells:]
            next_group = next_group + n_groups[seed_cell]
        search_radii = np.where(
            counts > 0, 2 * radii + kth_distances + _DISTANCE_TOLERANCE, -np.inf
        )
        return cls(search_radii, first_group, n_groups)

    @property
    def size(self) -> int:
        """The number of groups."""
        return int((self.first_group + self.n_groups).max())

    def needs(self, pivot_distances: np.ndarray) -> list[tuple[range, np.ndarray]]:
        """Pair each group range with the indices of candidates in any of its cells' search radii."""
        within_radius = pivot_distances <= self.reach
        assignments = []
        for start in np.unique(self.first_group):
            cells = np.flatnonzero((self.first_group == start) & (self.n_groups > 0))
            groups = range(start, start + self.n_groups[cells[0]])
            assignments.append(
                (groups, np.flatnonzero(within_radius[:, cells].any(axis=1)))
            )
        return assignments
