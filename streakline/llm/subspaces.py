"""Subspace partitioning for the pigeonhole similarity join.

For unit vectors, a cosine similarity of at least ``t`` is equivalent to a squared distance of at
most ``2 - 2t``. The dimensions are split into blocks, each with a proportional share of that
distance budget. By the pigeonhole principle, a pair within the total budget is within budget in at
least one block. Vectors are randomly rotated first so that all blocks are equally selective.
"""

from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np

from streakline.llm.vectors import random_unit_vectors

# Coordinates are scaled to this root mean square and rounded to integers. This makes squared
# distances exact, so all tasks agree on the first block in which a pair matches.
_SPREAD = 2**16


@dataclass(frozen=True)
class Block:
    """Vector ``coordinates`` in one subspace, with ``budget`` as the maximum squared distance."""

    coordinates: np.ndarray
    budget: float

    def within_budget(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the ``left`` and ``right`` row pairs within the distance budget."""
        squared_norms = np.square(self.coordinates).sum(axis=1)
        squared_distances = -2 * self.coordinates[left] @ self.coordinates[right].T
        squared_distances += squared_norms[left, None]
        squared_distances += squared_norms[right]
        return squared_distances <= self.budget

    def cells(self, n_splits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign rows to grid cells, returning row indices, cell ids and home-cell flags.

        The subspace is bisected ``n_splits`` times to form a grid. Each row is assigned to the cell
        that contains it (its home cell) and replicated to every higher-numbered cell within the
        distance budget, so two nearby rows are co-located in the higher of their home cells.
        """
        n_rows, dim = self.coordinates.shape
        rows = np.arange(n_rows)
        squared_distances = np.zeros(n_rows)
        home_cells = cell_ids = np.zeros(n_rows, np.int64)
        for axis, axis_splits in enumerate(np.bincount(np.arange(n_splits) % dim)):
            n_bins = 2**axis_splits
            coords = self.coordinates[:, [axis]]
            edges = _equiprobable_bin_edges(n_bins)
            home_cells = home_cells * n_bins + np.searchsorted(
                edges[1:-1], coords[:, 0]
            )
            totals = (
                squared_distances[:, None]
                + np.square(coords - coords.clip(edges[:-1], edges[1:]))[rows]
            )
            parent_idx, bin_idx = np.nonzero(totals <= self.budget)
            rows = rows[parent_idx]
            cell_ids = cell_ids[parent_idx] * n_bins + bin_idx
            squared_distances = totals[parent_idx, bin_idx]
        should_emit = cell_ids >= home_cells[rows]
        return (
            rows[should_emit],
            cell_ids[should_emit],
            (cell_ids == home_cells[rows])[should_emit],
        )


@dataclass(frozen=True)
class Subspaces:
    """Splits vectors into blocks of about ``block_size`` dimensions for a cosine ``threshold``."""

    block_size: int
    threshold: float
    _rotations: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def split(self, vectors: np.ndarray) -> list[Block]:
        """Normalize, rotate and quantize the vectors, then split their dimensions into blocks."""
        dim = vectors.shape[1]
        if dim not in self._rotations:
            self._rotations[dim] = (
                random_unit_vectors(dim, dim) * np.sqrt(dim) * _SPREAD
            )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        rotated = np.rint(unit_vectors @ self._rotations[dim])
        # Allow for rounding, which changes the difference between two coordinates by at most 1.
        budget_per_dim = (np.sqrt(2 - 2 * self.threshold) * _SPREAD + 2) ** 2
        blocks = np.array_split(rotated, -(-dim // self.block_size), axis=1)
        return [Block(coords, coords.shape[1] * budget_per_dim) for coords in blocks]


def _equiprobable_bin_edges(n_bins: int) -> np.ndarray:
    """Return equal-probability bin edges for a scaled coordinate of a random unit vector."""
    inner_edges = (
        NormalDist(sigma=_SPREAD).inv_cdf(i / n_bins) for i in range(1, n_bins)
    )
    return np.array([-np.inf, *inner_edges, np.inf])
