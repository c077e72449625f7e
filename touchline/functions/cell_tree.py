"""A k-d tree over a block of points, with weighted sums per cell for computing exact k-means cluster totals.

A cell that lies entirely within one centre's region contributes its precomputed sums, so its points are not scanned
(Kanungo et al., "An Efficient k-Means Clustering Algorithm", 2002). The *moments* of a set of points are the sums of
their weights, weighted coordinates and weighted squared norms, computed separately for each weight column.
"""

from typing import NamedTuple

import numpy as np

from touchline.functions.batched import register_pickle_by_value

register_pickle_by_value(__name__)

# Points per cell at each tree level. The first level is the root, which covers the whole block.
POINTS_PER_CELL = (16384, 2048, 256, 32, 8)
TREE_SCHEMA = "size INT, points BINARY, weights BINARY, cells ARRAY<BINARY>"

_POINT_BATCH_SIZE = 1024


def compute_moments(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the moments of each point, with shape (point, weight column, moment)."""
    unweighted = np.column_stack(
        [np.ones(len(points)), points, np.einsum("ij,ij->i", points, points)]
    )
    return weights[:, :, None] * unweighted[:, None]


def _shifted_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to the centres minus each point's squared norm, with points on the last axis."""
    distances = (-2 * centres.reshape(-1, points.shape[1]) @ points.T).reshape(
        *centres.shape[:-1], len(points)
    )
    distances += (centres**2).sum(axis=-1)[..., None]
    return distances


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point, working in batches to support many centres."""
    batches = np.split(points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE))
    return np.concatenate(
        [
            ((centres**2).sum(axis=1) - 2 * batch @ centres.T).argmin(axis=1)
            for batch in batches
        ]
    )


def _assignment_mask(distances: np.ndarray) -> np.ndarray:
    """Return a (model, centre, point) mask of each point's nearest centre per model. Ties go to the first centre."""
    is_nearest = distances == distances.min(axis=1, keepdims=True)
    for centre in range(1, distances.shape[1]):
        is_nearest[:, centre] &= ~is_nearest[:, :centre].any(axis=1)
    return is_nearest


def _sum_moments(
    membership: np.ndarray, moments: np.ndarray, weight_indices: np.ndarray
) -> np.ndarray:
    totals = np.empty((*membership.shape[:2], moments.shape[-1]))
    for index in np.unique(weight_indices):
        totals[weight_indices == index] = (
            membership[weight_indices == index].astype(float) @ moments[:, index]
        )
    return totals


def cluster_totals(
    points: np.ndarray,
    moments: np.ndarray,
    centres: np.ndarray,
    weight_indices: np.ndarray,
) -> np.ndarray:
    """Sum the ``moments`` of the points assigned to each centre. ``centres`` has shape (model, centre, dimension)."""
    return _sum_moments(
        _assignment_mask(_shifted_squared_distances(points, centres)),
        moments,
        weight_indices,
    )


class CellTree(NamedTuple):
    """Points sorted by cell, plus one array per level holding each cell's midpoint, half-widths and moments."""

    points: np.ndarray
    weights: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def grow(
        cls, points: np.ndarray, weights: np.ndarray
    ) -> tuple["CellTree", np.ndarray]:
        """Build the tree by repeatedly splitting each cell on its widest dimension. Also return the sort order."""
        order, size, indices = (
            np.arange(len(points)),
            POINTS_PER_CELL[0],
            np.arange(len(points)),
        )
        while size > POINTS_PER_CELL[-1]:
            ordered, starts = points[order], indices[::size]
            split_dims = (
                np.maximum.reduceat(ordered, starts)
                - np.minimum.reduceat(ordered, starts)
            ).argmax(axis=1)
            order = order[
                np.lexsort(
                    (ordered[indices, split_dims[indices // size]], indices // size)
                )
            ]
            size //= 2
        points = points[order]
        weights = weights[order]
        levels = []
        moments = compute_moments(points, weights).reshape(len(points), -1)
        for starts in (indices[::size] for size in POINTS_PER_CELL):
            low = np.minimum.reduceat(points, starts)
            high = np.maximum.reduceat(points, starts)
            levels.append(
                np.hstack(
                    [
                        (low + high) / 2,
                        (high - low) / 2,
                        np.add.reduceat(moments, starts),
                    ]
                )
            )
        return cls(points, weights, levels), order

    def stored(self) -> dict:
        """Serialise the tree to a single row matching ``TREE_SCHEMA``."""
        arrays = {"points": self.points.tobytes(), "weights": self.weights.tobytes()}
        return {
            "size": len(self.points),
            **arrays,
            "cells": [level.tobytes() for level in self.levels],
        }

    @classmethod
    def from_row(cls, row: dict) -> "CellTree":
        """Deserialise a tree from a row produced by ``stored``."""
        points, weights = (
            np.frombuffer(row[name]).reshape(row["size"], -1)
            for name in ("points", "weights")
        )
        width = 2 * points.shape[1] + weights.shape[1] * (points.shape[1] + 2)
        return cls(
            points,
            weights,
            [np.frombuffer(level).reshape(-1, width) for level in row["cells"]],
        )

    def totals(
        self, centres: np.ndarray, weight_indices: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the ``cluster_totals`` of all points and the number of points scanned individually.

        ``weight_indices`` selects each model's weight column. A cell is expanded if a cluster boundary of any model
        may intersect it.
        """
        num_dims = self.points.shape[1]
        sizes = (*POINTS_PER_CELL, 1)
        totals = np.zeros((*centres.shape[:2], num_dims + 2))
        cells = np.arange(1)
        left, right = np.triu_indices(centres.shape[1], 1)
        slopes = 2 * np.abs(centres[:, left] - centres[:, right])
        for level, size, child_size in zip(self.levels, sizes, sizes[1:]):
            midpoints, half_widths, moments = np.split(
                level[cells], [num_dims, 2 * num_dims], axis=1
            )
            distances = _shifted_squared_distances(midpoints, centres)
            membership = _assignment_mask(distances)
            crosses_boundary = (
                np.abs(distances[:, left] - distances[:, right])
                < slopes @ half_widths.T
            )
            should_expand = (
                crosses_boundary & (membership[:, left] | membership[:, right])
            ).any(axis=(0, 1))
            moments = moments.reshape(len(cells), self.weights.shape[1], num_dims + 2)
            totals += _sum_moments(membership & ~should_expand, moments, weight_indices)
            cells = (
                cells[should_expand, None] * (size // child_size)
                + np.arange(size // child_size)
            ).ravel()
            cells = cells[cells * child_size < len(self.points)]
        for batch in np.split(
            cells, range(_POINT_BATCH_SIZE, len(cells), _POINT_BATCH_SIZE)
        ):
            points = self.points[batch]
            totals += cluster_totals(
                points,
                compute_moments(points, self.weights[batch]),
                centres,
                weight_indices,
            )
        return totals, len(cells)
