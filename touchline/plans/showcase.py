"""Jobs that build and export player cards for the web showcase."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from touchline.functions.names import file_key, folded, initials, search_key, slug
from touchline.operators import cards, photos
from touchline.operators.frames import materialize, materialize_with_metrics
from touchline.operators.scoring import filter_scored
from touchline.plans.profiles import create_photo_folder, build_new_photos
from touchline.plans.scores import register_score_view, get_score_view
from touchline.plans.season import Season
from touchline.reporting import ObservedMetrics, count_by_value, report
from touchline.sources.photo_folder import write_photos_lazily
from touchline.sources.store import Store
from touchline.sources.text_files import read_cards, write_card_arrays, write_cards

__all__ = [
    "browse_cards",
    "card_entries",
    "explain_scores",
    "export_card_arrays",
    "export_player_cards",
    "lookup_card_slugs",
    "name_keys",
    "peer_percentiles",
    "rebuild_showcase",
]


def name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's join key, page slug, initials, photo file key and search key from the name."""
    key_funcs = {
        "folded": folded,
        "slug": slug,
        "initials": initials,
        "file_key": file_key,
        "search_key": search_key,
    }
    players = Store(spark, data_dir).read("dim_player")
    return players.select(
        "player_id",
        *(func("player_name").alias(name) for name, func in key_funcs.items()),
    )


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored player's percentile rank within their role for fifteen metrics."""
    return cards.peer_percentiles(Season.at(spark, data_dir).scored)


def card_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, label and format the six role-specific statistics shown on each card."""
    return cards.card_entries(Season.at(spark, data_dir).scored)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the club and sample size adjustments to each card's score."""
    return cards.explain_factors(Season.at(spark, data_dir).scored)


def lookup_card_slugs(
    spark: SparkSession, data_dir: str, *, slugs: Sequence[str] = ()
) -> DataFrame:
    """Resolve all slugs, or only ``slugs``, to cards, flagging those shadowed by a higher-ranked card's slug."""
    resolved = cards.resolve_card_slugs(Season.at(spark, data_dir).scored)
    return resolved.filter(resolved.slug.isin(*slugs)) if slugs else resolved


def write_player_cards(spark: SparkSession, photo_files: DataFrame, path: str) -> int:
    """Build cards from the registered score view, write them to ``path`` and return the card count."""
    top_three_aggs = {
        f"rank_{rank}": F.max(when(col("rank") == rank, col("name")))
        for rank in (1, 2, 3)
    }
    ranked = cards.build_player_cards(filter_scored(get_score_view(spark)), photo_files)
    observed = ObservedMetrics(ranked, cards=count("*"), **top_three_aggs)
    write_cards(observed.rows, path)
    return observed.report(f"Wrote {path}")["cards"]


def _export_and_read_cards(
    season: Season, photo_files: DataFrame, target: Store
) -> DataFrame:
    register_score_view(season.score_view)
    with target.new_version("cards") as path:
        write_player_cards(target.spark, photo_files, path)
    return read_cards(target.spark, path)


def export_player_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    photo_folder: str | None = None,
) -> DataFrame:
    """Export one nested JSON card per scored player in rank order, then read the export back."""
    season = Season.at(spark, data_dir).with_photos_in(photo_folder)
    return _export_and_read_cards(
        season, season.table("photo_files"), Store.for_output(spark, out_dir)
    )


def rebuild_showcase(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    photo_folder: str | None = None,
) -> DataFrame:
    """Generate missing portrait cutouts, then export cards that reference the new photos.

    Photos are saved as in ``cut_out_photos``. Cards are replaced only after all photos are written, so no card
    references a missing file and an interrupted run is safe to retry. Returns the cards read back from the export,
    with their photo status (present, saved or missing) and the size of each newly saved photo.
    """
    season = Season.at(spark, data_dir)
    target = Store.for_output(spark, out_dir)
    folder = create_photo_folder(target, photo_folder)
    existing = season.table("photo_files").select("file_name")
    saved = materialize(
        write_photos_lazily(
            photos.deduplicate_by_file_name(build_new_photos(season)), folder
        )
    )
    exported = _export_and_read_cards(
        season, existing.union(saved.select("file_name")), target
    )
    status_aggs = count_by_value("photo_status", photos.CARD_PHOTO_STATUSES)
    enriched, counts = materialize_with_metrics(
        photos.with_photo_origin(exported, existing, saved), **status_aggs
    )
    report("Cards by photo", counts)
    return enriched


def export_card_arrays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cards_per_file: int = 1000,
    photo_folder: str | None = None,
) -> DataFrame:
    """Export the cards as JSON arrays for a static web page to fetch, then read the export back."""
    season = Season.at(spark, data_dir).with_photos_in(photo_folder)
    with Store.for_output(spark, out_dir).new_version("card_arrays") as path:
        write_card_arrays(
            cards.build_player_cards(season.scored, season.table("photo_files")),
            path,
            cards_per_file,
        )
    return read_cards(spark, path, as_array=True)


def browse_cards(
    spark: SparkSession, data_dir: str, *, pages: int = 2, cards_path: str | None = None
) -> DataFrame:
    """Return the first pages of cards for each showcase filter, from ``cards_path`` if given or from a new export."""
    exported = (
        read_cards(spark, cards_path)
        if cards_path
        else export_player_cards(spark, data_dir)
    )
    return cards.paginate_cards(exported, pages)
