"""Jobs that ingest landed files into the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from touchline.domain import NEXT_SEASON, PRIOR_SEASON, PROVIDER_CODES, STORED_SEASON
from touchline.errors import ConfigurationError
from touchline.operators.careers import STATUSES, Careers
from touchline.operators.cleaning import (
    clean_lines,
    ensure_columns,
    count_line_outcomes,
)
from touchline.operators.clubs import suggest_points_matches, unrated_clubs
from touchline.operators.frames import materialize, materialize_with_metrics
from touchline.operators.landed import get_latest_totals, merge_families
from touchline.operators.ranking import score_desc_order, with_row_number
from touchline.operators.star import build_star_schema, join_star_schema
from touchline.plans.season import Season
from touchline.reporting import ObservedMetrics, count_by_value, report, report_examples
from touchline.schemas import TABLES
from touchline.sources.provider_feed import read_provider_feed
from touchline.sources.season_file import read_season_file
from touchline.sources.store import Store
from touchline.sources.text_files import export_csv

__all__ = [
    "clean_season_rows",
    "club_coefficients",
    "load_season_star",
    "merge_prior_season",
    "most_discounted_clubs",
    "provider_snapshot",
    "rebuild_season_scores",
    "roll_over_season",
    "season_load_report",
    "suggest_club_points",
    "teams_without_points",
]

PRIOR_SEASON_EXPORT = "prior_season"
CAREER_TABLES = ("career_players", "career_facts")


def _read_season_export(store: Store, season_file: str | None) -> DataFrame:
    return (
        read_season_file(store.spark, season_file)
        if season_file
        else store.read("season_export")
    )


def clean_season_rows(
    spark: SparkSession, data_dir: str, *, season_file: str | None = None
) -> DataFrame:
    """Cast the season export's columns and filter out repeated headers, multi-club totals and other leagues."""
    return clean_lines(_read_season_export(Store(spark, data_dir), season_file))


def season_load_report(
    spark: SparkSession, data_dir: str, *, season_file: str | None = None
) -> DataFrame:
    """Count the season export rows that a load keeps, and the dropped rows by reason."""
    return count_line_outcomes(_read_season_export(Store(spark, data_dir), season_file))


def load_star_schema(source: Store, target: Store, season_file: str | None) -> Season:
    """Overwrite the three star schema tables in ``target`` as a single unit.

    Return a ``Season`` that uses the new tables and reads all others from ``source``.
    """
    cleaned_df = materialize(clean_lines(_read_season_export(source, season_file)))
    table_metrics = {
        name: ObservedMetrics(df, rows=count("*"))
        for name, df in build_star_schema(cleaned_df).items()
    }
    written_tables = target.replace_together(
        {name: metrics.rows for name, metrics in table_metrics.items()}
    )
    report(
        "Season loaded",
        {name: metrics.figures["rows"] for name, metrics in table_metrics.items()},
    )
    return Season(source, written_tables)


def load_season_star(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    season_file: str | None = None,
) -> DataFrame:
    """Load a season into the team, player and fact tables, and return the written facts joined to both dimensions.

    Rows are read from the CSV ``season_file`` if given, otherwise from the ``season_export`` table.
    """
    season = load_star_schema(
        Store(spark, data_dir), Store.for_output(spark, out_dir), season_file
    )
    return join_star_schema(season.facts, season.players, season.teams).selectExpr(
        "stat_id",
        "line_no",
        "player_id",
        "player_name",
        "birth_year",
        "nation",
        "position",
        "int(age) AS age",
        "team_id",
        "team_name",
        "competition",
        "minutes",
        "goals",
    )


def _load_stored_careers(store: Store) -> Careers:
    if store.has(CAREER_TABLES[0]):
        return Careers(*map(store.read, CAREER_TABLES))
    facts_df = ensure_columns(store.read_as_stored("fact_stats"), TABLES["fact_stats"])
    return Careers.of_season(
        STORED_SEASON, store.read("dim_player"), facts_df, store.read("dim_team")
    )


def roll_over_season(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    season_file: str | None = None,
    season: str = NEXT_SEASON,
) -> DataFrame:
    """Merge a new season into the career tables and return which players stayed, moved, arrived or left.

    Players are matched on exact name and birth year, and matched players keep their id, role and market value. All
    players and their per-season facts are written together as ``career_players`` and ``career_facts``. These tables
    are seeded from the stored season, which is not modified, and each later season is merged in. The latest season
    can be reloaded.
    """
    source = Store(spark, data_dir)
    existing_careers = _load_stored_careers(source)
    (latest_season,) = existing_careers.players.agg(F.max("last_season")).first()
    if season <= STORED_SEASON or season < (latest_season or season):
        raise ConfigurationError(
            f"Season {season} cannot follow season {latest_season or STORED_SEASON}."
        )
    incoming_careers = Careers.of_season(
        season,
        **build_star_schema(
            materialize(clean_lines(_read_season_export(source, season_file)))
        ),
    )
    merged_tables = dict(
        zip(
            CAREER_TABLES,
            existing_careers.followed_by(season, incoming_careers),
            strict=True,
        )
    )
    updated_careers = Careers(
        *source.output(out_dir).replace_together(merged_tables).values()
    )
    moves_df, status_counts = materialize_with_metrics(
        updated_careers.moves(season), **count_by_value("status", STATUSES)
    )
    report(f"Players of season {season}", status_counts)
    return moves_df


def store_coefficients(season: Season, target: Store) -> DataFrame:
    """Write and return the club coefficients. Also write and report the clubs with no points."""
    unrated_df = season.rated_clubs.rows.filter("points IS NULL").select(
        "team_id", "team_name"
    )
    written_tables = target.replace_together(
        {"club_coefficients": season.coefficients, "unrated_clubs": unrated_df}
    )
    report_examples(
        "Clubs without points, all listed in unrated_clubs",
        written_tables["unrated_clubs"],
    )
    return written_tables["club_coefficients"]


def club_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each club's coefficient, from 0.70 for the strongest club across all leagues to 1.15 for the weakest."""
    return store_coefficients(
        Season.at(spark, data_dir), Store.for_output(spark, out_dir)
    )


def teams_without_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List club names with no points in ``team_points``, usually because of a spelling mismatch."""
    season = Season.at(spark, data_dir)
    return unrated_clubs(season.teams, season.table("team_points"), season.players)


def suggest_club_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely match in the manually entered ``team_points`` for each club without points."""
    season = Season.at(spark, data_dir)
    return suggest_points_matches(season.teams, season.table("team_points"))


def most_discounted_clubs(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """List the clubs with the lowest coefficients, to help spot mistyped points totals."""
    return (
        Season.at(spark, data_dir)
        .coefficients.orderBy("club_coef", "team_id")
        .limit(places)
    )


def rebuild_season_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    season_file: str | None = None,
) -> DataFrame:
    """Load a new season, write its club coefficients, and rank its scored young players within each position."""
    source = Store(spark, data_dir)
    target = Store.for_output(spark, out_dir)
    source.require("team_points", "scorecards")
    season = load_star_schema(source, target, season_file)
    season = season.using(club_coefficients=store_coefficients(season, target))
    player_columns = (
        "stat_id",
        "player_id",
        "player_name",
        "age",
        "position",
        "role_code",
        "team_name",
    )
    scores_df = materialize(
        season.scored.select(*player_columns, "club_coef", "raw_score", "score")
    )
    return with_row_number(
        scores_df, score_desc_order(), "position_rank", by=["position"]
    )


def merge_prior_season(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    season: str = PRIOR_SEASON,
    leagues: Sequence[str] = PROVIDER_CODES,
) -> DataFrame:
    """Merge a prior season's standard, miscellaneous and shooting statistics into one flat CSV file."""
    merged_df = materialize(
        merge_families(Store(spark, data_dir).read("stat_families"), season, leagues)
    )
    export_csv(Store.for_output(spark, out_dir), PRIOR_SEASON_EXPORT, merged_df)
    return merged_df


def provider_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str = STORED_SEASON,
    leagues: Sequence[str] = PROVIDER_CODES,
) -> DataFrame:
    """Deduplicate the xG provider's feed, keeping the latest totals for each player and club."""
    return get_latest_totals(
        read_provider_feed(Store(spark, data_dir)).pulls, season, leagues
    )
