"""Find players without a photo, resolve their portrait URLs, and process the downloaded images into photos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    when,
)

from touchline.functions.expressions import first_matching_label
from touchline.functions.names import photo_filename, search_key
from touchline.functions.pixels import render_png, subject
from touchline.functions.populations import is_regular, is_young
from touchline.operators import pages
from touchline.operators.frames import (
    prevent_filter_pushdown,
    materialize,
    repartition_across_cores,
)
from touchline.operators.joins import semi_join, lookup_join, bloom_filter_by_keys
from touchline.operators.name_rules import get_latest_rules
from touchline.operators.profiles import (
    PORTRAIT_WEIGHTS,
    best_candidate,
    with_ranked_candidates,
    with_search_results,
)
from touchline.operators.ranking import first_per_key, last_per_key

PHOTO_STATUSES = ("present", "no_candidate", "no_link", "no_image", "to_download")
CUT_OUT_STATUSES = ("present", "no_download", "unreadable", "saved")
CARD_PHOTO_STATUSES = ("present", "saved", "missing")
PHOTO_FIGURES = (
    "subject_pixels",
    "crop_left",
    "crop_top",
    "crop_width",
    "crop_height",
    "width",
    "height",
)

# Crop margin per side, as a percentage of the subject's width and height, and the maximum photo size in pixels.
MARGIN_WIDTH, MARGIN_HEIGHT = 28, 22
MAX_WIDTH, MAX_HEIGHT = 600, 700


def _distinct_photo_files(photo_files: DataFrame) -> DataFrame:
    return photo_files.select("file_name", lit(True).alias("has_photo")).distinct()


def with_photo_status(df: DataFrame, photo_files: DataFrame) -> DataFrame:
    """Add the player's photo ``file_name`` to fact rows, and whether it is in ``photo_files`` (``has_photo``)."""
    with_file_name = df.withColumn("file_name", photo_filename("player_name"))
    return lookup_join(
        with_file_name,
        _distinct_photo_files(photo_files),
        "file_name",
        spread_by="stat_id",
    ).fillna(False, ["has_photo"])


def find_missing_photos(metrics: DataFrame, photo_files: DataFrame) -> DataFrame:
    """Return the distinct names and clubs of young regular players with no photo in ``photo_files``."""
    regulars = metrics.filter(is_young() & is_regular() & isnotnull("player_name"))
    missing_photos = with_photo_status(regulars, photo_files).filter("NOT has_photo")
    return missing_photos.select("player_name", "team_name", "file_name").distinct()


def diagnose_searches(missing_photos: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the search outcome for each name and club: the step that failed, or the best candidate."""
    ranked = with_ranked_candidates(
        with_search_results(missing_photos, searches, "player_name", "team_name"),
        "player_name",
    )
    failure_conditions = {
        "not_fetched": isnull("fetched"),
        "fetch_failed": ~col("fetched"),
        "no_table": isnull("result_rows"),
        "empty_table": col("result_rows") == 0,
        "no_usable_row": isnull("best"),
        "without_link": isnull("best.candidate.profile_path"),
    }
    return ranked.withColumn("best", get("ranked", 0)).select(
        "player_name",
        "team_name",
        first_matching_label(failure_conditions, otherwise="with_link").alias(
            "outcome"
        ),
        "result_rows",
        "best.candidate.site_name",
        "best.candidate.site_club",
        "best.match_score",
    )


def _prefilter_fetches(
    fetches: DataFrame, df: DataFrame, page_key: Column
) -> DataFrame:
    """Filter fetches to the pages referenced by ``df``. The Bloom filter may keep a few false positives."""
    return bloom_filter_by_keys(
        fetches, df.select(page_key.alias("page_key")), "page_key"
    )


def resolve_photo_sources(
    scored: DataFrame, photo_files: DataFrame, name_rules: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the portrait URL to download for each scored row, or a status explaining why there is none.

    Players who already have a photo are not searched. Aliases replace names that differ on the profile site.
    Parsing pages is the expensive step, so unneeded search and profile pages are filtered out first.
    """
    players = with_photo_status(
        scored.select("stat_id", "player_name", "team_name"), photo_files
    )
    players = materialize(
        lookup_join(
            players,
            get_latest_rules(name_rules, "alias"),
            "player_name",
            spread_by="stat_id",
        )
        .withColumn("search_name", coalesce("other_name", "player_name"))
        .withColumn("wanted", when(~col("has_photo"), col("search_name")))
    )
    searches = pages.current_searches(
        _prefilter_fetches(fetches, players, search_key("wanted"))
    )
    best_matches = materialize(
        with_ranked_candidates(
            with_search_results(players, searches, "wanted", "stat_id"),
            "wanted",
            PORTRAIT_WEIGHTS,
        )
        .withColumn("best", best_candidate())
        .select(
            "stat_id",
            "player_name",
            "search_name",
            "has_photo",
            "best.match_score",
            "best.candidate.profile_path",
        )
    )
    skip_conditions = {
        "present": col("has_photo"),
        "no_candidate": isnull("match_score"),
        "no_link": isnull("profile_path"),
        "no_image": isnull("image_url"),
    }
    status = first_matching_label(skip_conditions, otherwise="to_download").alias(
        "status"
    )
    portraits = pages.portraits(
        _prefilter_fetches(fetches, best_matches, col("profile_path"))
    )
    joined = lookup_join(best_matches, portraits, "profile_path", spread_by="stat_id")
    return joined.select(
        "stat_id",
        "player_name",
        "search_name",
        status,
        "match_score",
        "profile_path",
        "image_url",
    )


def build_download_list(sources: DataFrame) -> DataFrame:
    """Return one ``image_url`` per missing ``file_name``, using the lowest ``stat_id`` if players share a name."""
    per_file = sources.filter("status = 'to_download'").groupBy(
        photo_filename("player_name").alias("file_name")
    )
    return per_file.agg(min_by("image_url", "stat_id").alias("image_url"))


def _is_safe_file_name(file_name: Column) -> Column:
    """Check that a file name is valid and cannot escape its directory. The caller hashes unsafe names."""
    return (
        file_name.isNotNull()
        & ~file_name.rlike(r"[/\x00]")
        & octet_length(file_name).between(1, 255)
    )


def select_downloads(sources: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return, per player name, ``is_present`` and the latest successful download of the first row that has one."""
    successful = downloads.filter("http_status = 200 AND image IS NOT NULL").select(
        "image_url", "fetched_at", "download_id"
    )
    latest = last_per_key(successful, ["image_url"], "fetched_at", "download_id")
    joined = lookup_join(
        sources.filter("player_name IS NOT NULL"),
        latest,
        "image_url",
        spread_by="stat_id",
    )
    joined = joined.selectExpr(
        "player_name", "stat_id", "status = 'present' AS is_present", "download_id"
    )
    return first_per_key(
        joined, ["player_name"], isnull("download_id"), "stat_id"
    ).drop("stat_id")


def _with_margin(
    start: Column, end: Column, limit: Column, margin_percent: int
) -> tuple[Column, Column]:
    """Return the start and length of the crop along one axis, including the margin and clamped to the image."""
    margin = call_function("div", (end - start) * margin_percent, lit(100))
    crop_start = greatest(start - margin, lit(0))
    return crop_start, least(end + margin, limit) - crop_start


def _scale_to_fit(side: Column, width: Column, height: Column) -> Column:
    """Downscale one side of a crop to fit, preserving the aspect ratio. Rounds half up, to at least one pixel."""
    limits = (MAX_WIDTH, width), (MAX_HEIGHT, height)
    scaled = (
        call_function("div", 2 * side * max_size + size, 2 * size)
        for max_size, size in limits
    )
    return greatest(least(side, *scaled), lit(1))


def compute_crop_geometry(bbox: Column) -> list[Column]:
    """Compute the crop's left, top, width and height and the output size from a ``subject`` bounding box."""
    left, width = _with_margin(
        bbox["left"], bbox["right"], bbox["image_width"], MARGIN_WIDTH
    )
    top, height = _with_margin(
        bbox["top"], bbox["bottom"], bbox["image_height"], MARGIN_HEIGHT
    )
    geometry = (
        left,
        top,
        width,
        height,
        _scale_to_fit(width, width, height),
        _scale_to_fit(height, width, height),
    )
    return [
        column.cast("INT").alias(name)
        for column, name in zip(geometry, PHOTO_FIGURES[1:], strict=True)
    ]


def process_images(images: DataFrame) -> DataFrame:
    """Return a ``photo`` struct (``PHOTO_FIGURES`` and ``png``) per ``download_id``, null for unreadable images."""
    subjects = prevent_filter_pushdown(
        images.select("download_id", subject("image").alias("subject")), "subject"
    )
    subject_col = col("subject")
    geometry = compute_crop_geometry(subject_col)
    png = render_png(subject_col, geometry[:4], geometry[4:]).alias("png")
    photo = struct(
        subject_col["subject_pixels"].alias("subject_pixels"), *geometry, png
    )
    return subjects.select(
        "download_id", when(subject_col.isNotNull(), photo).alias("photo")
    )


def build_cutouts(selected: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the ``status`` per player name, with the measurements, ``file_name`` and ``png`` of any rendered photo.

    Only the selected images are shuffled and decoded, and each is decoded once.
    """
    images = repartition_across_cores(
        semi_join(downloads.select("download_id", "image"), selected, "download_id"),
        "download_id",
    )
    cutouts = lookup_join(
        selected, process_images(images), "download_id", "player_name"
    )
    skip_conditions = {
        "present": col("is_present"),
        "no_download": isnull("download_id"),
        "unreadable": isnull("photo"),
    }
    file_name = photo_filename("player_name")
    return cutouts.select(
        "player_name",
        first_matching_label(skip_conditions, otherwise="saved").alias("status"),
        "download_id",
        "photo.*",
        when(_is_safe_file_name(file_name), file_name)
        .otherwise(concat(sha2(file_name, 256), lit(".png")))
        .alias("file_name"),
    )


def deduplicate_by_file_name(cutouts: DataFrame) -> DataFrame:
    """Return ``width``, ``height`` and ``png`` per ``file_name``, keeping the first row by player name."""
    photos = cutouts.filter("status = 'saved'").select(
        "file_name", "player_name", "width", "height", "png"
    )
    return first_per_key(photos, ["file_name"], "player_name").drop("player_name")


def with_photo_origin(
    cards: DataFrame, photo_files: DataFrame, saved_photos: DataFrame
) -> DataFrame:
    """Add ``photo_status`` (present, saved or missing) to cards, and the dimensions of newly saved photos."""
    existing_files = (
        photo_files.select("file_name")
        .distinct()
        .withColumn("photo_status", lit("present"))
    )
    new_files = saved_photos.join(existing_files, "file_name", "left_anti")
    new_files = new_files.selectExpr(
        "file_name",
        "'saved' AS photo_status",
        "width AS photo_width",
        "height AS photo_height",
    )
    all_files = new_files.unionByName(existing_files, allowMissingColumns=True)
    joined = lookup_join(
        cards.withColumn("file_name", photo_filename("name")),
        all_files,
        "file_name",
        spread_by="rank",
    )
    return joined.drop("file_name").fillna("missing", ["photo_status"])
