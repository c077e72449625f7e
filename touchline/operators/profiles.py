"""Link young players to profile site entries using the stored search results for their names.

Candidates are kept in an array column and are scored and sorted within each player's row, so no further shuffle is
needed after the join on the search key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bround,
    coalesce,
    col,
    element_at,
    equal_null,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from touchline.functions.expressions import all_of, first_matching_label, record
from touchline.functions.fields import age_in_years
from touchline.functions.names import search_key, sort_words
from touchline.functions.populations import is_young
from touchline.functions.similarity import TextComparator, similarity_to_each
from touchline.operators.joins import lookup_join
from touchline.operators.ranking import with_row_number
from touchline.operators.star import with_team

# Weights of name and club similarity in the match score. A portrait is still valid after a transfer, so portrait
# matching gives the club less weight.
PROFILE_WEIGHTS = (0.7, 0.3)
PORTRAIT_WEIGHTS = (0.9, 0.1)
# Minimum score to accept a link without manual review, and minimum similarity ratio for a name-only match.
MIN_ACCEPTED_SCORE = 85
MIN_NAME_ONLY_SIMILARITY = 60

PROFILE_COLUMNS = {"position_detail": "STRING", "market_value": "STRING"}
LINK_FIELDS = ("site_name", "site_club", *PROFILE_COLUMNS, "profile_path")
LINK_COLUMNS = (
    "player_id",
    "player_name",
    "team_name",
    *LINK_FIELDS,
    "match_score",
    "flag",
)
LINK_FLAGS = ("accepted", "review", "not_found")


def select_players_to_search(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return young players with a non-null name and a known team, including goalkeepers."""
    young_players = players.withColumn("age", age_in_years("age")).filter(
        is_young() & isnotnull("player_name")
    )
    return with_team(young_players, teams).select(
        "player_id", "player_name", "team_name"
    )


def with_search_results(
    df: DataFrame, searches: DataFrame, name_col: str, spread_by: str
) -> DataFrame:
    """Join the current search results for ``name_col``. ``candidates`` is empty, not null, if there are none."""
    joined = lookup_join(
        df.withColumn("page_key", search_key(name_col)), searches, "page_key", spread_by
    )
    return joined.withColumn("candidates", coalesce("candidates", array()))


def with_ranked_candidates(
    df: DataFrame, name_col: str, weights: tuple[float, float] = PROFILE_WEIGHTS
) -> DataFrame:
    """Add ``ranked``: candidates scored against ``name_col`` and ``team_name``, best first, ties in page order."""
    name_weight, club_weight = weights

    def normalize_name(text: Column) -> Column:
        return sort_words(lower(text))

    def score_candidate(candidate: Column, index: Column) -> Column:
        name_score = get("name_scores", index)
        club_score = get("club_scores", index)
        # Structs sort by their fields in order.
        return record(
            match_score=F.round(name_score * name_weight + club_score * club_weight, 6),
            earliness=-index,
            candidate_no=index + 1,
            name_score=name_score,
            club_score=club_score,
            candidate=candidate,
        )

    site_names = transform("candidates.site_name", normalize_name)
    site_clubs = transform("candidates.site_club", lower)
    similarities = {
        "name_scores": similarity_to_each(
            TextComparator.ratio, normalize_name(col(name_col)), site_names
        ),
        "club_scores": similarity_to_each(
            TextComparator.partial_ratio, lower("team_name"), site_clubs
        ),
    }
    ranked = sort_array(transform("candidates", score_candidate), asc=False)
    return df.withColumns(similarities).withColumn("ranked", ranked)


def best_candidate() -> Column:
    """Return the top-ranked candidate, or null if its match score is zero."""
    best = get("ranked", 0)
    return when(best["match_score"] > 0, best)


def rank_candidates(players: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per player and candidate, with the candidate's scores and rank."""
    ranked = with_ranked_candidates(
        with_search_results(players, searches, "player_name", "player_id"),
        "player_name",
    )
    # With plain posexplode, Spark infers a filter on the array size, which would score every candidate again.
    exploded = ranked.select(
        "player_id", posexplode_outer("ranked").alias("index", "scored")
    ).filter("index IS NOT NULL")
    return exploded.select(
        "player_id",
        "scored.candidate_no",
        "scored.candidate.site_name",
        "scored.name_score",
        "scored.club_score",
        "scored.match_score",
        (col("index") + 1).alias("candidate_rank"),
    )


def match_by_name(players: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each player's best candidate by name only. Candidate fields are null below the similarity threshold."""
    ratios = similarity_to_each(
        TextComparator.ratio,
        lower("player_name"),
        transform("candidates.site_name", lower),
    )
    best_ratio = col("best_ratio")
    best_position = when(
        best_ratio >= MIN_NAME_ONLY_SIMILARITY,
        array_position("ratios", best_ratio).cast("INT"),
    )
    detail_cols = ("best.site_name", "best.position_detail", "best.market_value")
    return (
        with_search_results(players, searches, "player_name", "player_id")
        .withColumn("ratios", ratios)
        .withColumn("best_ratio", zeroifnull(array_max("ratios")))
        .withColumns(
            {
                "candidate_no": best_position,
                "best": element_at("candidates", best_position),
            }
        )
        .select("player_id", "player_name", "best_ratio", "candidate_no", *detail_cols)
    )


def profile_links(players: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each player's best candidate and its review flag, as ``LINK_COLUMNS`` and ``fetch_id``."""
    ranked = with_ranked_candidates(
        with_search_results(players, searches, "player_name", "player_id"),
        "player_name",
    )
    score = bround("best.match_score", 1)
    flag = first_matching_label(
        {"not_found": score.isNull(), "accepted": score >= MIN_ACCEPTED_SCORE},
        otherwise="review",
    )
    return (
        ranked.withColumn("best", best_candidate())
        .select(
            "*",
            "best.candidate.*",
            zeroifnull(score).alias("match_score"),
            flag.alias("flag"),
        )
        .select(*LINK_COLUMNS, "fetch_id")
    )


def build_review_queue(links: DataFrame) -> DataFrame:
    """Return the links that were not accepted, numbered by ascending match score."""
    output_cols = (
        "player_id",
        "player_name",
        "team_name",
        "site_name",
        "site_club",
        "position_detail",
        "match_score",
    )
    to_review = links.filter("flag <> 'accepted'").select(*output_cols)
    return with_row_number(
        to_review, ["match_score", "player_name", "player_id"], "queue_no"
    ).select("queue_no", *output_cols)


def with_profiles(players: DataFrame, links: DataFrame) -> DataFrame:
    """Update each player's detailed position and market value from their link, and add ``flag`` and ``changed``."""
    profiles = links.select(
        "player_id", "flag", struct(*PROFILE_COLUMNS).alias("profile")
    )
    updates = {
        column: when(
            col("flag") != "not_found", nullif(f"profile.{column}", lit(""))
        ).otherwise(col(column))
        for column in PROFILE_COLUMNS
    }
    changed = ~all_of(
        equal_null(column, new_value) for column, new_value in updates.items()
    )
    merged = players.join(profiles, "player_id", "left").withColumns(
        {"changed": changed, **updates}
    )
    return merged.select(*players.columns, "flag", "changed")
