"""Lazily loaded season tables and derived DataFrames, used as the input to most jobs."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.domain import XG_METRICS
from touchline.functions.names import photo_filename
from touchline.operators.cleaning import ensure_columns
from touchline.operators.clubs import coefficient_table, rate_clubs
from touchline.operators.frames import (
    Sized,
    materialize_with_size,
    repartition_across_cores,
)
from touchline.operators.joins import Bucketed, to_dataframe
from touchline.operators.metrics import with_metrics
from touchline.operators.scorecard import Scorecard
from touchline.operators.scoring import (
    SCORE_COLUMNS,
    filter_scored,
    with_factors,
    with_scores,
    filter_young_outfield,
)
from touchline.operators.star import join_star_schema
from touchline.sources.photo_folder import list_candidate_photos
from touchline.sources.store import Store

STAR_TABLES = ("dim_team", "dim_player", "fact_stats")
SCORING_TABLES = (*STAR_TABLES, "team_points", "scorecards")
CURRENT_SCORECARD = "current"


class Season:
    """Lazy access to a store's tables and the metrics -> factors -> scores pipeline built on them."""

    def __init__(
        self, store: Store, tables: Mapping[str, DataFrame | Bucketed] | None = None
    ):
        self.store = store
        self._tables = dict(tables or {})

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "Season":
        """Create a season backed by the store at ``data_dir``."""
        return cls(Store(spark, data_dir))

    def using(self, **tables: DataFrame) -> "Season":
        """Return a copy with the given table overrides, such as a corrected player dimension."""
        return Season(self.store, {**self._tables, **tables})

    def with_facts(self, facts: DataFrame) -> "Season":
        """Return a copy with a different fact table, reusing the scorecard and club ratings."""
        season = self.using(fact_stats=facts)
        season.scorecard, season.rated_clubs = self.scorecard, self.rated_clubs
        return season

    def with_photos_in(self, folder: str | None) -> "Season":
        """Return a copy with ``photo_files`` listed from ``folder``, or this season if no folder is given."""
        if not folder:
            return self
        expected_files = self.players.select(
            photo_filename("player_name").alias("file_name")
        )
        return self.using(photo_files=list_candidate_photos(expected_files, folder))

    def _as_laid_out(self, name: str) -> DataFrame | Bucketed:
        if name not in self._tables:
            self._tables[name] = self.store.read_for_join(name)
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        """Return the table's override if set, otherwise the stored table with its declared schema."""
        return to_dataframe(self._as_laid_out(name))

    @property
    def facts(self) -> DataFrame:
        """Season totals, one row per player and spell at a club."""
        return self.table("fact_stats")

    @property
    def players(self) -> DataFrame:
        """The player dimension."""
        return self.table("dim_player")

    @property
    def teams(self) -> DataFrame:
        """The team dimension."""
        return self.table("dim_team")

    @cached_property
    def fetches(self) -> DataFrame:
        """Stored pages, repartitioned if the scan would leave cores idle, as parsing costs far more than reading."""
        pages = self.table("site_pages")
        return (
            repartition_across_cores(pages, "fetch_id")
            if self.store.leaves_cores_idle("site_pages")
            else pages
        )

    @cached_property
    def facts_to_update(self) -> DataFrame:
        """The fact table with all stored columns, including undeclared ones, and any missing xG columns added."""
        return ensure_columns(
            self.store.read_as_stored("fact_stats"), dict.fromkeys(XG_METRICS, "DOUBLE")
        )

    @cached_property
    def scorecard(self) -> Scorecard:
        """The current scorecard."""
        return Scorecard.load(self.table("scorecards"), CURRENT_SCORECARD)

    @cached_property
    def rated_clubs(self) -> Sized:
        """All teams with their club coefficient, which is null for teams without points.

        Coefficients are computed from the current points unless ``club_coefficients`` was passed to ``using``.
        """
        if "club_coefficients" not in self._tables:
            return rate_clubs(self.teams, self.table("team_points"))
        return materialize_with_size(
            self.teams.join(
                self.table("club_coefficients").drop("team_name"), "team_id", "left"
            )
        )

    @cached_property
    def coefficients(self) -> DataFrame:
        """Club coefficients for teams that have points."""
        return coefficient_table(self.rated_clubs.rows)

    @cached_property
    def metrics(self) -> DataFrame:
        """Facts for all ages joined to players and teams, with rate metrics. Does not require points or scorecards."""
        return with_metrics(
            join_star_schema(self._as_laid_out("fact_stats"), self.players, self.teams)
        )

    @cached_property
    def rated_metrics(self) -> DataFrame:
        """``metrics`` plus ``club_coef``, included in the team dimension to avoid an extra fact table join."""
        teams = self.rated_clubs.select(
            "team_id", "team_name", "competition", "club_coef"
        )
        return with_metrics(
            join_star_schema(self._as_laid_out("fact_stats"), self.players, teams)
        )

    @cached_property
    def factors(self) -> DataFrame:
        """Rows for young outfield players, with their role and scoring factors."""
        return with_factors(filter_young_outfield(self.rated_metrics))

    @cached_property
    def scores(self) -> DataFrame:
        """``factors`` plus the raw and final scores, which may be null."""
        return with_scores(self.factors, self.scorecard)

    @cached_property
    def scored(self) -> DataFrame:
        """``scores`` filtered to rows with a non-null score."""
        return filter_scored(self.scores)

    @cached_property
    def score_view(self) -> DataFrame:
        """The published columns of ``scores``."""
        return self.scores.select(*SCORE_COLUMNS)
