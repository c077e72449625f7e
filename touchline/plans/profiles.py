"""Jobs that extract detailed roles, market values and portraits from stored profile site pages, without fetching."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import pages, photos, profiles
from touchline.operators.cleaning import ensure_columns
from touchline.operators.frames import materialize, materialize_with_metrics
from touchline.operators.photo_audit import audit_files
from touchline.plans.season import Season
from touchline.reporting import count_by_value, report
from touchline.session import run_concurrently
from touchline.sources.photo_folder import list_photo_folder, write_photos_lazily
from touchline.sources.store import Store
from touchline.sources.text_files import export_csv

__all__ = [
    "attach_profiles",
    "audit_photo_files",
    "best_search_name",
    "cut_out_photos",
    "diagnose_missing_photos",
    "link_player_profiles",
    "link_review_queue",
    "missing_photos",
    "profile_images",
    "rank_search_candidates",
    "resolve_player_photos",
    "search_candidates",
]

REVIEW_QUEUE = "profile_review_queue"


def _get_current_searches(season: Season) -> DataFrame:
    return pages.current_searches(season.fetches)


def _get_players_to_search(season: Season) -> DataFrame:
    return profiles.select_players_to_search(season.players, season.teams)


def build_profile_links(season: Season) -> DataFrame:
    """Return the profile link for each searched player."""
    return profiles.profile_links(
        _get_players_to_search(season), _get_current_searches(season)
    ).select(*profiles.LINK_COLUMNS)


def search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the candidate players from the latest successful fetch of each search."""
    return pages.explode_candidates(_get_current_searches(Season.at(spark, data_dir)))


def profile_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL of the largest portrait from the latest successful fetch of each profile."""
    return pages.portraits(Season.at(spark, data_dir).fetches)


def rank_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each young player's search results, weighting name similarity 70% and club similarity 30%."""
    season = Season.at(spark, data_dir)
    return profiles.rank_candidates(
        _get_players_to_search(season), _get_current_searches(season)
    )


def best_search_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each young player's best search result by name alone, with a minimum similarity of 60."""
    season = Season.at(spark, data_dir)
    return profiles.match_by_name(
        _get_players_to_search(season), _get_current_searches(season)
    )


def link_player_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link each young player to a profile, then export all links and a manual review queue of the uncertain ones."""
    season = Season.at(spark, data_dir)
    target = Store.for_output(spark, out_dir)
    links, flag_counts = materialize_with_metrics(
        build_profile_links(season), **count_by_value("flag", profiles.LINK_FLAGS)
    )
    report("Profile links", flag_counts)
    run_concurrently(
        spark,
        lambda: export_csv(target, "profile_links", links),
        lambda: export_csv(target, REVIEW_QUEUE, profiles.build_review_queue(links)),
    )
    return links


def link_review_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the profile links that were not accepted, worst match first."""
    links = materialize(build_profile_links(Season.at(spark, data_dir)))
    review_queue = profiles.build_review_queue(links)
    export_csv(Store.for_output(spark, out_dir), REVIEW_QUEUE, review_queue)
    return review_queue


def store_profiles(season: Season, players: DataFrame, target: Store) -> DataFrame:
    """Write ``players`` enriched with their linked profiles, and return them with ``flag`` and ``changed`` columns."""
    players = ensure_columns(players, profiles.PROFILE_COLUMNS)
    updated = materialize(profiles.with_profiles(players, build_profile_links(season)))
    target.replace("dim_player", updated.drop("flag", "changed"))
    return updated


def attach_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the detailed role and market value of each linked profile to the player table."""
    season = Season.at(spark, data_dir)
    updated = store_profiles(
        season, season.store.read_as_stored("dim_player"), season.store.output(out_dir)
    )
    return updated.select(
        "player_id", "player_name", *profiles.PROFILE_COLUMNS, "flag", "changed"
    )


def missing_photos(
    spark: SparkSession, data_dir: str, *, photo_folder: str | None = None
) -> DataFrame:
    """List the young regulars whose photo is missing from the stored listing, or from ``photo_folder`` if given."""
    season = Season.at(spark, data_dir).with_photos_in(photo_folder)
    return photos.find_missing_photos(season.metrics, season.table("photo_files"))


def audit_photo_files(
    spark: SparkSession, data_dir: str, *, photo_folder: str | None = None
) -> DataFrame:
    """Classify each photo file as in use, empty, misnamed, redundant or orphaned. No files are modified.

    Audits the mounted ``photo_folder`` if given, otherwise the stored listing.
    """
    season = Season.at(spark, data_dir)
    files = (
        list_photo_folder(spark, photo_folder)
        if photo_folder
        else season.table("photo_files")
    )
    return audit_files(files, season.players)


def diagnose_missing_photos(
    spark: SparkSession, data_dir: str, *, photo_folder: str | None = None
) -> DataFrame:
    """Report which step of the profile search failed for each young regular without a photo."""
    missing = missing_photos(spark, data_dir, photo_folder=photo_folder)
    return photos.diagnose_searches(
        missing, _get_current_searches(Season.at(spark, data_dir))
    )


def find_portraits(
    season: Season, scored: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialised photo status of each scored row, and the row count per status."""
    sources = photos.resolve_photo_sources(
        scored, season.table("photo_files"), season.table("name_rules"), season.fetches
    )
    sources, status_counts = materialize_with_metrics(
        sources, **count_by_value("status", photos.PHOTO_STATUSES)
    )
    report("Photos", status_counts)
    return sources, status_counts


def resolve_player_photos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    photo_folder: str | None = None,
) -> DataFrame:
    """Find the portrait of every scored player who has no photo yet, and export the download list."""
    season = Season.at(spark, data_dir).with_photos_in(photo_folder)
    sources, _ = find_portraits(season, season.scored)
    export_csv(
        Store.for_output(spark, out_dir),
        "photo_downloads",
        photos.build_download_list(sources),
    )
    return sources


def build_new_photos(season: Season) -> DataFrame:
    """Return the portrait processing status for each scored player name, with the photo if one can be generated."""
    sources = find_portraits(season, season.scored)[0]
    downloads = season.table("portrait_downloads")
    return photos.build_cutouts(
        materialize(photos.select_downloads(sources, downloads)), downloads
    )


def create_photo_folder(target: Store, photo_folder: str | None) -> str:
    """Create ``photo_folder``, by default ``photos`` in the output store, and return its path."""
    photo_store = Store(target.spark, photo_folder or f"{target.root}/photos")
    photo_store.create()
    return photo_store.root


def cut_out_photos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    photo_folder: str | None = None,
) -> DataFrame:
    """Convert downloaded portraits to showcase photos: background removed, padded, and at most 600 by 700 pixels.

    Players whose photo is in the stored listing are skipped. New photos are written to ``photo_folder``, by default
    ``photos`` in the output store. Existing files are never overwritten, so a rerun resumes an interrupted job.
    """
    output_folder = create_photo_folder(Store.for_output(spark, out_dir), photo_folder)
    pending_writes = write_photos_lazily(
        build_new_photos(Season.at(spark, data_dir)), output_folder
    )
    results, status_counts = materialize_with_metrics(
        pending_writes, **count_by_value("status", photos.CUT_OUT_STATUSES)
    )
    report("Portraits", status_counts)
    return results.drop("file_name")
