"""Build the raw score formula from the terms in the ``scorecards`` table.

The view, mart, backtest, breakdown and formula checks all use this module, so a weight change in the table applies
everywhere. A scorecard has only a few dozen terms, which are inlined as column expressions so that scoring needs no join.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, coalesce, col, inline, lit

from touchline.functions.expressions import (
    MinFunction,
    sum_columns,
    at_most,
    case_when,
    map_lookup,
)
from touchline.operators.frames import collect_at_most
from touchline.operators.metrics import METRICS

# Shot accuracy imputed for players with no shots.
DEFAULT_SHOT_ACCURACY = 0.35
# Bonus for the youngest players, which earns full points on the age term.
MAX_AGE_BONUS = 2.0
# Metrics whose cap is a natural upper bound and is not calibrated per season.
BOUNDED_METRICS = ("min_pct", "ppm", "age_bonus")
KNOWN_METRICS = (*METRICS, "attack_p90", "age_bonus")

MAX_TERMS = 1000

_TERM_TYPE = (
    "STRUCT<term_id BIGINT, metric STRING, cap DOUBLE, weight DOUBLE, usable BOOLEAN>"
)


@dataclass(frozen=True)
class Term:
    """A weighted metric in a role's score formula."""

    term_id: int
    role_code: str
    metric: str
    cap: float | None
    weight: float

    @property
    def usable(self) -> bool:
        """Whether the term can be computed. An unusable term makes every score for its role null."""
        return self.metric in KNOWN_METRICS and self.cap != 0

    def value(self) -> Column:
        """Return the uncapped metric value."""
        if self.metric == "attack_p90":
            return col("goals_p90") + col("assists_p90")
        if self.metric == "shot_accuracy":
            return coalesce("shot_accuracy", lit(DEFAULT_SHOT_ACCURACY))
        return (
            col(self.metric)
            if self.metric in KNOWN_METRICS
            else lit(None).cast("DOUBLE")
        )

    def points(self, minimum: MinFunction = at_most) -> Column:
        """Return the term's points, out of ``10 * weight``. The order of floating-point operations affects near-ties."""
        if not self.usable:
            return lit(None).cast("DOUBLE")
        if self.metric == "age_bonus":
            return self.value() * self.weight * 10.0 / MAX_AGE_BONUS
        normalized = (
            self.value()
            if self.cap is None
            else minimum(self.value(), lit(self.cap)) / self.cap
        )
        return normalized * 10.0 * self.weight


@lru_cache(maxsize=16)
def _total(terms: tuple[Term, ...], minimum: MinFunction) -> Column:
    """Build the total score expression. Cached per scorecard because each column operation costs a JVM call."""
    return _combine_terms_by_role(
        terms,
        lambda role_terms: sum_columns(term.points(minimum) for term in role_terms),
    ).cast("DOUBLE")


def _combine_terms_by_role(
    terms: tuple[Term, ...], combine: Callable[[list[Term]], Column]
) -> Column:
    roles = dict.fromkeys(term.role_code for term in terms)
    return case_when(
        (col("role_code") == role, combine([t for t in terms if t.role_code == role]))
        for role in roles
    )


@dataclass(frozen=True)
class Scorecard:
    """A named scorecard with its terms in summation order."""

    name: str
    terms: tuple[Term, ...]

    @classmethod
    def load(cls, scorecards: DataFrame, name: str) -> "Scorecard":
        """Load the scorecard called ``name`` from the ``scorecards`` table."""
        terms_df = scorecards.filter(col("scorecard") == name).drop("scorecard")
        terms = [
            Term(**row.asDict())
            for row in collect_at_most(
                terms_df, MAX_TERMS, f"terms in scorecard '{name}'"
            )
        ]
        return cls(name, tuple(sorted(terms, key=lambda term: term.term_id)))

    def tuned(self) -> "Scorecard":
        """Return a copy with only the terms whose cap is calibrated on each season's players."""
        terms = (
            term
            for term in self.terms
            if term.cap is not None and term.metric not in BOUNDED_METRICS
        )
        return replace(self, terms=tuple(terms))

    def with_caps(self, caps: Mapping[int, float]) -> "Scorecard":
        """Return a copy with the given cap overrides, keyed by term ID."""
        return replace(
            self,
            terms=tuple(
                replace(term, cap=caps.get(term.term_id, term.cap))
                for term in self.terms
            ),
        )

    def total(self, minimum: MinFunction = at_most) -> Column:
        """Return the unrounded sum of the terms for the row's role, or null if the role has no terms."""
        return _total(self.terms, minimum)

    def unweighted_points(self) -> Column:
        """Return an array of points for the terms of the row's role, with every weight set to 1."""
        points = _combine_terms_by_role(
            self.terms,
            lambda role_terms: array(
                *(replace(term, weight=1.0).points() for term in role_terms)
            ),
        )
        return points.cast("ARRAY<DOUBLE>")

    def settings(self, start_id: int) -> list[tuple]:
        """Return the terms as ``scorecards`` table rows, with sequential IDs from ``start_id``."""
        numbered_terms = enumerate(self.terms, start_id)
        return [
            (term_id, self.name, term.role_code, term.metric, term.cap, term.weight)
            for term_id, term in numbered_terms
        ]

    def rows_per_term(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``term`` (a struct) of its role, with ``metric_value`` and ``points``."""
        terms_by_role = {}
        for term in self.terms:
            terms_by_role.setdefault(term.role_code, []).append(
                asdict(term) | {"usable": term.usable}
            )
        array_columns = {
            "metric_value": _combine_terms_by_role(
                self.terms, lambda role_terms: array(*map(Term.value, role_terms))
            ).cast("ARRAY<DOUBLE>"),
            "points": _combine_terms_by_role(
                self.terms, lambda role_terms: array(*map(Term.points, role_terms))
            ).cast("ARRAY<DOUBLE>"),
            "term": map_lookup("role_code", terms_by_role, f"ARRAY<{_TERM_TYPE}>"),
        }
        return df.withColumns(array_columns).select(
            "stat_id", "role_code", inline(arrays_zip(*array_columns))
        )
