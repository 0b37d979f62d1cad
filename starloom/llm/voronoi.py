"""Voronoi partitioning for top-k search: pivots, cell statistics and pruning bounds.

Maximum inner product search reduces to nearest-neighbour search on the unit sphere (Neyshabur and
Srebro 2015). Data vectors are divided by the maximum norm and get an extra component that brings
them to unit norm. Query vectors are normalized and get 0 as their extra component.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

# Well above the rounding error of distances on the unit sphere, so bounds stay conservative.
TOLERANCE = 1e-5

_REFINEMENT_ITERATIONS = 5


@dataclass(frozen=True)
class Space:
    """The maximum dimension and norm of the vectors, and the pivots in the augmented space."""

    width: int
    longest: float
    pivots: np.ndarray | None = None

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Stack integer vectors into a matrix, zero-padding the shorter ones."""
        rows = np.zeros((len(vectors), self.width), np.int64)
        mask = np.arange(self.width) < vectors.value_lengths().to_numpy()[:, None]
        rows[mask] = vectors.flatten().to_numpy()
        return rows

    def lift_data(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / (self.longest or 1.0)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(1)))]
        )

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and augment queries. Zero vectors stay zero, equidistant from all data."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.column_stack([vectors / np.maximum(norms, 1), np.zeros(len(vectors))])

    def with_pivots(self, sample: np.ndarray, num_pivots: int) -> "Space":
        """Return a copy with k-means pivots, initialized from ``num_pivots`` sampled vectors."""
        points = self.lift_data(sample)
        pivots = np.unique(points[:num_pivots], axis=0)
        for _ in range(_REFINEMENT_ITERATIONS):
            cells = pairwise_distances(points, pivots).argmin(1)
            pivots = np.array(
                [points[cells == cell].mean(0) for cell in np.unique(cells)]
            )
        return replace(self, pivots=pivots)


@dataclass(frozen=True)
class Cells:
    """Per-cell statistics: row count (``rows``) and maximum distance to the pivot (``reach``)."""

    rows: np.ndarray
    reach: np.ndarray


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        np.square(left).sum(1)[:, None] + np.square(right).sum(1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def compute_pruning_bounds(
    space: Space,
    query_cells: Cells,
    near_cells: np.ndarray,
    near_distances: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a candidate row's minimum distance to its pivot, per query cell and data cell.

    The rows described by ``near_cells`` and ``near_distances`` must have distinct ids. By the
    triangle inequality, every query in a cell has k of them, excluding itself, within a known
    radius. Rows too close to another pivot lie outside that radius and can be pruned.
    """
    pivot_distances = pairwise_distances(space.pivots, space.pivots)
    radius = np.full(len(pivot_distances), np.inf)
    if len(near_cells) > k:
        upper_bounds = (
            query_cells.reach[:, None] + pivot_distances[:, near_cells] + near_distances
        )
        radius = np.partition(upper_bounds, k, axis=1)[:, k]
    return pivot_distances - (query_cells.reach + radius + TOLERANCE)[:, None]


def bundle_cells(space: Space, query_cells: Cells, max_rows: int) -> list[np.ndarray]:
    """Group neighbouring query cells into bundles, since they share most of their candidates.

    A bundle has at most ``max_rows`` queries, unless it is a single cell.
    """
    pivot_distances = pairwise_distances(space.pivots, space.pivots)
    pending = np.flatnonzero(query_cells.rows)
    bundles = []
    while len(pending):
        pending = pending[
            np.argsort(pivot_distances[pending[0], pending], kind="stable")
        ]
        num_cells = max(
            1, np.searchsorted(np.cumsum(query_cells.rows[pending]), max_rows, "right")
        )
        bundles.append(pending[:num_cells])
        pending = pending[num_cells:]
    return bundles
