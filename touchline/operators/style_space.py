"""Build the playing-style feature space from eight standardised rates and their principal components (PCA).

A single aggregation computes an 8 x 8 covariance matrix per group. The eigenvectors are embedded in the query plan as
literals, so standardisation and projection are plain column arithmetic.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, zeroifnull

from touchline.errors import MalformedFileError
from touchline.functions.expressions import sum_columns, all_of, constant, map_lookup
from touchline.functions.populations import is_outfield, is_regular
from touchline.operators.frames import collect_at_most
from touchline.operators.statistics import covariances

# Maps each feature column to its z-score column.
FEATURES = {
    "goals_p90": "z_goals",
    "assists_p90": "z_assists",
    "shots_p90": "z_shots",
    "tackles_p90": "z_tackles",
    "interceptions_p90": "z_interceptions",
    "fouls_drawn_p90": "z_fouls_drawn",
    "min_pct": "z_min_pct",
    "ppm": "z_ppm",
}
Z_SCORE_COLUMNS = tuple(FEATURES.values())
PCA_COLUMNS = ("pc1", "pc2", "pc3")

_FEATURE_PAIRS = list(combinations_with_replacement(FEATURES, 2))
_MAX_GROUPS = 1000
_SPACE_TYPE = "STRUCT<means ARRAY<DOUBLE>, deviations ARRAY<DOUBLE>, loadings ARRAY<ARRAY<DOUBLE>>>"


@dataclass(frozen=True)
class StyleSpace:
    """Fitted scaling and PCA parameters for one population. A constant feature has a standard deviation and z-scores of 0."""

    row_count: int
    means: np.ndarray
    deviations: np.ndarray
    loadings: np.ndarray
    explained_shares: list[float | None]

    @classmethod
    def from_moments(cls, moments: list[Row]) -> "StyleSpace":
        """Fit PCA on the correlation matrix derived from ``covariances`` rows. Empty input gives an empty space."""
        feature_index = {feature: index for index, feature in enumerate(FEATURES)}
        means = np.zeros(len(FEATURES))
        stddevs = np.zeros(len(FEATURES))
        cov_matrix = np.zeros((len(FEATURES),) * 2)
        for moment in moments:
            i, j = (feature_index[feature] for feature in _FEATURE_PAIRS[moment.pair])
            cov_matrix[i, j] = cov_matrix[j, i] = moment.covariance
            if i == j and moment.varies:
                means[i], stddevs[i] = moment.mean, np.sqrt(moment.covariance)
        if not np.isfinite(cov_matrix).all():
            raise MalformedFileError(
                "A style feature is so large that its variance cannot be computed."
            )
        scale = np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
        eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix * np.outer(scale, scale))
        loadings = np.array(
            [
                _normalize_sign(vector)
                for vector in eigenvectors.T[::-1][: len(PCA_COLUMNS)]
            ]
        )
        variance_ratios = [
            float(v / eigenvalues.sum()) if stddevs.any() else None
            for v in eigenvalues[::-1][: len(PCA_COLUMNS)]
        ]
        return cls(
            moments[0].row_count if moments else 0,
            means,
            stddevs,
            loadings,
            variance_ratios,
        )

    @property
    def has_axes(self) -> bool:
        """Whether the space was fitted on enough rows for its principal components to be meaningful."""
        return self.row_count >= len(PCA_COLUMNS)

    def as_lists(self) -> dict[str, list]:
        """Return the parameters needed to project a row, as Python lists."""
        return {
            "means": self.means.tolist(),
            "deviations": self.deviations.tolist(),
            "loadings": self.loadings.tolist(),
        }

    def loading_rows(self) -> list[tuple[int, str, float, float | None]]:
        """Return (component, feature, loading, explained variance ratio) for every component and feature."""
        return [
            (component + 1, feature, float(loading), self.explained_shares[component])
            for component, vector in enumerate(self.loadings if self.has_axes else ())
            for feature, loading in zip(FEATURES, vector, strict=True)
        ]


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Resolve an eigenvector's arbitrary sign by making its largest-magnitude entry positive (the first, if tied)."""
    magnitudes = np.abs(vector)
    return vector * np.sign(vector[np.argmax(magnitudes >= magnitudes.max() - 1e-12)])


def has_finite_features() -> Column:
    """Return whether all eight features are present. Infinite values count as missing because they would corrupt the moments."""
    return all_of(F.abs(feature) < math.inf for feature in FEATURES)


def filter_non_null_features(metrics: DataFrame) -> DataFrame:
    """Filter to regular outfield players of any age with no null features. Infinite values are allowed."""
    return metrics.filter(
        is_regular() & is_outfield() & all_of(map(isnotnull, FEATURES))
    )


def select_style_population(metrics: DataFrame) -> DataFrame:
    """Filter to regular outfield players of any age whose features are all non-null and finite."""
    return metrics.filter(is_regular() & is_outfield() & has_finite_features())


def fit_space(df: DataFrame) -> StyleSpace:
    """Fit a single style space on ``df``, which must have no missing features."""
    return StyleSpace.from_moments(
        collect_at_most(
            covariances(df, _FEATURE_PAIRS), len(_FEATURE_PAIRS), "covariances"
        )
    )


def fit_spaces(df: DataFrame, group_col: str) -> dict[str, StyleSpace]:
    """Fit one style space per group in a single pass. ``group_col`` must have low cardinality."""
    moments_by_group = {}
    for moment in collect_at_most(
        covariances(df, _FEATURE_PAIRS, [group_col]),
        _MAX_GROUPS * len(_FEATURE_PAIRS),
        "covariances",
    ):
        moments_by_group.setdefault(moment[group_col], []).append(moment)
    return {
        group: StyleSpace.from_moments(moments_by_group[group])
        for group in sorted(moments_by_group)
    }


@cache
def _z_score_columns() -> dict[str, Column]:
    means = col("_space.means")
    stddevs = col("_space.deviations")
    return {
        z_score: zeroifnull(try_divide(col(feature) - means[index], stddevs[index]))
        for index, (feature, z_score) in enumerate(FEATURES.items())
    }


@cache
def _pca_columns() -> dict[str, Column]:
    z_scores = [col(name) for name in Z_SCORE_COLUMNS]
    loadings = col("_space.loadings")
    vectors = {
        pc_name: loadings[component] for component, pc_name in enumerate(PCA_COLUMNS)
    }
    return {
        pc_name: sum_columns(z * vector[index] for index, z in enumerate(z_scores))
        for pc_name, vector in vectors.items()
    }


def _place(df: DataFrame, space: Column) -> DataFrame:
    return (
        df.withColumn("_space", space)
        .withColumns(_z_score_columns())
        .withColumns(_pca_columns())
        .drop("_space")
    )


def place(df: DataFrame, space: StyleSpace) -> DataFrame:
    """Project rows into ``space``, adding z-scores (using the population standard deviation) and PCA coordinates."""
    return _place(df, constant(space.as_lists(), _SPACE_TYPE))


def project_by_group(
    df: DataFrame, group_col: str, spaces: Mapping[str, StyleSpace]
) -> DataFrame:
    """Project each row into its group's style space. The PCA coordinates are null for groups with no fitted space."""
    return _place(
        df,
        map_lookup(
            group_col,
            {group: space.as_lists() for group, space in spaces.items()},
            _SPACE_TYPE,
        ),
    )
