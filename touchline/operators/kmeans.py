"""Batched k-means over multiple groups, restarts and resamples, using the full dataset.

Fitting each model with MLlib would scan the rows once per model and iteration. Here the rows are materialized once, as
a ``PointCloud``. Each restart is initialized on the cloud's k-means|| summary, which aggregates all rows, and then runs
exact Lloyd iterations on the full data until it converges. One job runs an iteration for all restarts of all groups.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    get,
    lit,
)

from touchline.functions.cell_tree import cluster_totals
from touchline.functions.expressions import sum_columns
from touchline.operators.frames import create_local_df
from touchline.operators.point_cloud import PerGroup, PointCloud
from touchline.reporting import log, report

CLUSTERS = 3
STARTS = 10
MAX_STEPS = 300
# A model has converged when no centre would move further than this, in standard deviations.
TOLERANCE = 0.005
# Candidate updates, as multiples of the Lloyd step and of the previous update (momentum). Each iteration picks the one
# with the lowest error. The first never increases the error; the others halve the iterations needed on a plateau.
_MOVES = np.array([(1, 0), (2, 0.7), (4, 2)])
_TRIES_PER_CENTRE = 3


class FitConfig(NamedTuple):
    """Settings for one clustering of every group: the random seed for its restarts and a positive row weight."""

    seed: int
    weight: Column | float = 1.0


@dataclass(frozen=True)
class Model:
    """Cluster centres for one group, fit and restart. ``means``, ``sizes`` and ``error`` describe the assigned rows."""

    group: str
    fit: int
    start: int
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    error: float

    def ordered_by(self, feature: int) -> "Model":
        """Return a copy with clusters sorted by ascending mean of ``feature``, empty clusters last."""
        order = np.lexsort((self.means[:, feature], self.sizes == 0))
        return replace(
            self,
            centres=self.centres[order],
            means=self.means[order],
            sizes=self.sizes[order],
        )


@cache
def _nearest_centre(features: tuple[str, ...]) -> tuple[Column, list[Column]]:
    """Build expressions for the squared distances to the centres and the resulting ``error`` and ``cluster``."""
    point = [col(feature) for feature in features]
    centres = [get("_centres", index) for index in range(CLUSTERS)]
    distances = array(
        *(
            sum_columns(F.pow(x - centre[axis], 2) for axis, x in enumerate(point))
            for centre in centres
        )
    )
    error = array_min("_distances")
    cluster = array_position("_distances", error).cast("INT") - 1
    return distances.alias("_distances"), [
        error.alias("error"),
        cluster.alias("cluster"),
    ]


def assign_clusters(
    rows: DataFrame,
    group: str,
    features: Sequence[str],
    models: Sequence[Model],
    how: str = "left",
) -> DataFrame:
    """Join each row to every model of its group, adding ``model``, ``fit``, the nearest ``cluster`` and ``error``.

    In a left join, a row whose group has no model appears once, with nulls.
    """
    centres_df = create_local_df(
        rows.sparkSession,
        [
            (model.group, index, model.fit, model.start, model.centres.tolist())
            for index, model in enumerate(models)
        ],
        f"{group} STRING, model INT, fit INT, start INT, _centres ARRAY<ARRAY<DOUBLE>>",
    )
    distances, assignment_cols = _nearest_centre(tuple(features))
    joined_df = rows.join(broadcast(centres_df), group, how)
    return (
        joined_df.select("*", distances)
        .select("*", *assignment_cols)
        .drop("_centres", "_distances")
    )


def _init_centres(moments: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Run greedy k-means++ on the weighted summary points. Each centre after the first is the best of a few samples."""
    weights = moments[:, 0]
    points = moments[:, 1:-1] / moments[:, :1]
    centres = []
    distances = np.full(len(points), np.inf)
    for num_trials in [1] + [_TRIES_PER_CENTRE] * (CLUSTERS - 1):
        sampling_weights = weights * distances if centres else weights
        candidates = points[
            (sampling_weights / rng.exponential(size=(num_trials, len(points)))).argmax(
                axis=1
            )
        ]
        candidate_distances = np.minimum(
            distances, ((candidates[:, None] - points) ** 2).sum(axis=2)
        )
        best_index = (candidate_distances @ weights).argmin()
        centres = [*centres, candidates[best_index]]
        distances = candidate_distances[best_index]
    return np.array(centres)


def _sum_squared_errors(centres: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Compute the within-cluster sum of squared errors from the cluster moments."""
    sizes = moments[..., :1]
    sums = moments[..., 1:-1]
    sum_squares = moments[..., -1]
    return (sum_squares + (centres * (sizes * centres - 2 * sums)).sum(axis=-1)).sum(
        axis=-1
    )


class _RestartBatch:
    """The state of all restarts for one group, as arrays whose first axis is ordered by fit and then by restart."""

    def __init__(self, summary: np.ndarray, fits: Sequence[FitConfig]):
        rngs = [np.random.default_rng(fit.seed % 2**64) for fit in fits]
        self.fits = np.repeat(np.arange(len(fits)), STARTS)
        self.centres = np.array(
            [_init_centres(summary[:, fit], rngs[fit]) for fit in self.fits]
        )
        self._totals = np.zeros((*self.centres.shape[:2], summary.shape[-1]))
        self.resume()

    def resume(self) -> None:
        """Mark every restart as active and reset its step and momentum, keeping its current centres."""
        self.moving = np.arange(len(self.fits))
        self._steps, self._last_moves = np.zeros((2, *self.centres.shape))

    def _moves(self) -> np.ndarray:
        return np.einsum(
            "mj,jsca->smca",
            _MOVES,
            [self._steps[self.moving], self._last_moves[self.moving]],
        )

    def proposals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centres after each candidate update of each active restart, and their fit indices."""
        centres = self.centres[self.moving, None] + self._moves()
        return np.concatenate(centres), np.repeat(self.fits[self.moving], len(_MOVES))

    def take_in(self, moments: np.ndarray, tolerance: float) -> None:
        """Apply each restart's best update, given the moments of its proposals. An empty cluster keeps its centre."""
        active, updates = self.moving, self._moves()
        moments = moments.reshape(*updates.shape[:3], -1)
        best = np.arange(len(active)), _sum_squared_errors(
            self.centres[active, None] + updates, moments
        ).argmin(axis=1)
        centres = self.centres[active] + updates[best]
        moments = moments[best]
        steps = (
            np.divide(
                moments[..., 1:-1],
                moments[..., :1],
                out=centres.copy(),
                where=moments[..., :1] > 0,
            )
            - centres
        )
        self.centres[active], self._last_moves[active] = centres, updates[best]
        self._totals[active], self._steps[active] = moments, steps
        self.moving = active[np.linalg.norm(steps, axis=2).max(axis=1) > tolerance]

    def best(self, group: str, fit: int) -> Model:
        """Return the fit's restart with the fewest empty clusters, breaking ties by lowest error."""
        sizes = self._totals[..., 0]
        errors = _sum_squared_errors(self.centres, self._totals)
        index = int(
            min(
                np.flatnonzero(self.fits == fit),
                key=lambda i: (np.count_nonzero(sizes[i] == 0), errors[i]),
            )
        )
        centres = self.centres[index]
        return Model(
            group,
            fit,
            index % STARTS,
            centres,
            centres + self._steps[index],
            sizes[index],
            float(errors[index]),
        )


def _run_lloyd_iterations(
    groups: Mapping[str, _RestartBatch],
    compute_moments: Callable[[Mapping], PerGroup],
    tolerance: float,
) -> int:
    """Iterate until all restarts converge or ``MAX_STEPS`` is reached, and return the iteration count."""
    for batch in groups.values():
        batch.resume()
    for iteration in range(MAX_STEPS):
        proposals = {
            name: batch.proposals()
            for name, batch in groups.items()
            if len(batch.moving)
        }
        if not proposals:
            return iteration
        for name, moments in compute_moments(proposals).items():
            groups[name].take_in(moments, tolerance)
    return MAX_STEPS


def fit_kmeans(
    rows: DataFrame,
    group: str,
    features: Sequence[str],
    row_id: str,
    fits: Sequence[FitConfig],
) -> list[Model]:
    """Fit k-means and return the restart with the lowest squared error for each group and fit.

    Intended for a small number of groups. A cluster is only empty if its group has fewer distinct points than clusters.
    """
    cloud = PointCloud(
        rows, group, features, row_id, [lit(fit.weight) for fit in fits], fits[0].seed
    )
    summary = cloud.overview()
    summary_points = {
        name: moments[:, 0, 1:-1] / moments[:, 0, :1]
        for name, moments in summary.items()
    }

    def compute_summary_moments(models: Mapping) -> PerGroup:
        return {
            name: cluster_totals(summary_points[name], summary[name], *models[name])
            for name in models
        }

    groups = {name: _RestartBatch(moments, fits) for name, moments in summary.items()}
    _run_lloyd_iterations(groups, compute_summary_moments, tolerance=1e-9)
    iterations = _run_lloyd_iterations(groups, cloud.totals, TOLERANCE)
    report(
        "K-means",
        {
            "steps": iterations,
            "rows_passed": cloud.points_passed,
            "rows_looked_at": cloud.points_looked_at,
        },
    )
    if unconverged_count := sum(len(batch.moving) for batch in groups.values()):
        log.warning(
            "%d k-means starts had not converged after %d steps.",
            unconverged_count,
            iterations,
        )
    return [
        batch.best(name, fit)
        for name, batch in groups.items()
        for fit in range(len(fits))
    ]
