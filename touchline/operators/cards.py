"""Player cards for the web showcase: peer percentiles, six statistics per role, and pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    format_string,
    lit,
    min_by,
    posexplode,
    rint,
    struct,
    when,
    zeroifnull,
)

from touchline.domain import OUTFIELD_POSITIONS
from touchline.functions.expressions import (
    case_when,
    all_matching_labels,
    first_matching_label,
    map_lookup,
    named,
    record,
    round_half_even,
)
from touchline.functions.fields import league_label
from touchline.functions.names import slug
from touchline.operators.frames import broadcast_if_small, materialize
from touchline.operators.joins import lookup_join
from touchline.operators.photos import with_photo_status
from touchline.operators.ranking import (
    compute_average_ranks,
    score_desc_order,
    leaders,
    with_row_number,
)
from touchline.operators.scorecard import DEFAULT_SHOT_ACCURACY
from touchline.schemas import CARD_SCHEMA

_ZERO_IF_MISSING = (
    "goals_p90",
    "assists_p90",
    "shots_p90",
    "tackles_p90",
    "interceptions_p90",
    "fouls_drawn_p90",
    "fouls_committed_p90",
    "crosses_p90",
    "np_goals_p90",
    "npxg_p90",
    "min_pct",
    "ppm",
)

# The six statistics on each role's card, in display order, and their showcase labels.
CARD_METRICS = {
    "FW": (
        "np_goals_p90",
        "npxg_p90",
        "shots_p90",
        "shot_accuracy",
        "assists_p90",
        "min_pct",
    ),
    "MF_DEF": (
        "tackles_p90",
        "interceptions_p90",
        "fouls_drawn_p90",
        "fouls_committed_p90",
        "ppm",
        "min_pct",
    ),
    "MF_OFF": (
        "attack_p90",
        "shots_p90",
        "defence_p90",
        "fouls_drawn_p90",
        "ppm",
        "min_pct",
    ),
    "DF": (
        "tackles_p90",
        "interceptions_p90",
        "crosses_p90",
        "fouls_drawn_p90",
        "ppm",
        "min_pct",
    ),
}
SLOTS = range(1, 7)
LABELS = {
    "np_goals_p90": "Buts hors pen./90",
    "npxg_p90": "npxG/90",
    "shots_p90": "Tirs/90",
    "shot_accuracy": "Précision tir",
    "assists_p90": "Passes déc/90",
    "min_pct": "Min%",
    "tackles_p90": "Tacles/90",
    "interceptions_p90": "Interceptions/90",
    "fouls_drawn_p90": "Fautes subies/90",
    "fouls_committed_p90": "Fautes commises/90",
    "ppm": "PPM équipe",
    "attack_p90": "Impact Off/90",
    "defence_p90": "Act. Déf/90",
    "crosses_p90": "Centres/90",
}

# Minimum percentile for each band.
BANDS = {"high": 70, "middle": 40, "low": 0}
# Page size and photo directory used by the showcase.
CARDS_PER_PAGE = 6
PHOTO_FOLDER = "data/photos/"


def _peer_metrics() -> dict[str, Column]:
    """Return the metric expressions used for peer ranking, with nulls replaced by defaults."""
    filled = {metric: zeroifnull(metric) for metric in _ZERO_IF_MISSING}
    return filled | {
        "shot_accuracy": coalesce("shot_accuracy", lit(DEFAULT_SHOT_ACCURACY)),
        "attack_p90": F.round(filled["goals_p90"] + filled["assists_p90"], 2),
        "defence_p90": F.round(filled["tackles_p90"] + filled["interceptions_p90"], 2),
    }


def peer_percentiles(scored: DataFrame) -> DataFrame:
    """Return one row per scored row and peer metric, with its percentile among players in the same role.

    Rounded rates have low cardinality, so only the distinct values are ranked and then joined back to the rows.
    """
    filled = materialize(scored.select("stat_id", "role_code", *named(_peer_metrics())))
    values = filled.unpivot(["stat_id", "role_code"], None, "metric", "metric_value")
    percentiles = broadcast_if_small(
        compute_average_ranks(values, ["role_code", "metric"], "metric_value")
    )
    ranked = values.join(percentiles, ["role_code", "metric", "metric_value"], "left")
    return ranked.select("stat_id", "metric", "role_code", "metric_value", "percentile")


def _card_values() -> Column:
    """Return an array of the six card metric values for the row's role."""
    values, role = _peer_metrics(), col("role_code")
    return case_when(
        (role == code, array(*map(values.get, metrics)))
        for code, metrics in CARD_METRICS.items()
    )


def _slots(df: DataFrame) -> DataFrame:
    exploded = df.select(
        "stat_id", "role_code", posexplode("readings").alias("slot", "metric_value")
    )
    return exploded.withColumn("slot", col("slot") + 1)


def _format_distinct_values(df: DataFrame) -> DataFrame:
    """Build a display lookup keyed by role, slot and metric value, so each value is ranked and formatted only once."""
    metric = col("metric")
    value = col("metric_value")
    display = (
        when(metric == "min_pct", format_string("%.1f%%", value))
        .when(metric == "shot_accuracy", format_string("%.0f%%", rint(value * 100)))
        .otherwise(format_string("%.2f", value))
    )
    band = first_matching_label(
        {name: col("percentile") >= threshold for name, threshold in BANDS.items()}
    )
    return (
        compute_average_ranks(_slots(df), ["role_code", "slot"], "metric_value")
        .withColumn(
            "metric",
            element_at(
                map_lookup("role_code", CARD_METRICS, "ARRAY<STRING>"), col("slot")
            ),
        )
        .withColumns(
            {"label": map_lookup(metric, LABELS), "display": display, "band": band}
        )
    )


def card_entries(scored: DataFrame) -> DataFrame:
    """Return the six labelled and formatted statistics for each scored row."""
    card_values = materialize(
        scored.select("stat_id", "role_code", _card_values().alias("readings"))
    )
    display_lookup = broadcast_if_small(_format_distinct_values(card_values))
    formatted = _slots(card_values).join(
        display_lookup, ["role_code", "slot", "metric_value"], "left"
    )
    return formatted.select(
        "stat_id", "slot", "metric", "label", "display", "percentile", "band"
    )


def _with_stats(df: DataFrame) -> DataFrame:
    """Build ``stats`` from ``readings`` with one lookup join per slot, which avoids exploding and regrouping the cards."""
    display_lookup = _format_distinct_values(df).select(
        struct("role_code", "slot", "metric_value").alias("reading"),
        record(l=col("label"), v=col("display"), p=col("percentile")).alias("entry"),
    )
    display_lookup = broadcast_if_small(display_lookup)
    role = col("role_code")
    for slot in SLOTS:
        join_key = record(
            role_code=role, slot=lit(slot), metric_value=element_at("readings", slot)
        )
        df = df.join(
            display_lookup.alias(f"slot{slot}"),
            join_key == col(f"slot{slot}.reading"),
            "left",
        )
    return df.withColumn("stats", array(*(f"slot{slot}.entry" for slot in SLOTS)))


def _round_display_factors(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {
            factor: round_half_even(col(factor), 2)
            for factor in ("reliability", "club_coef")
        }
    )


def build_player_cards(scored: DataFrame, photo_files: DataFrame) -> DataFrame:
    """Build one nested card per scored row, in rank order."""
    base_columns = [field for field in CARD_SCHEMA if field not in ("rank", "stats")]
    photo_path = when(col("has_photo"), concat(lit(PHOTO_FOLDER), "file_name"))
    base_cards = (
        with_photo_status(_round_display_factors(scored), photo_files)
        .withColumns(
            {
                "league": league_label("competition"),
                "photo": photo_path,
                "readings": _card_values(),
            }
        )
        .withColumnsRenamed(
            {"player_name": "name", "position": "pos", "team_name": "team"}
        )
        .select("stat_id", "role_code", "readings", *base_columns)
    )
    cards = _with_stats(materialize(base_cards)).select(
        "stat_id", *base_columns, "stats"
    )
    return with_row_number(cards, score_desc_order(), "rank").select(*CARD_SCHEMA)


def explain_factors(scored: DataFrame) -> DataFrame:
    """Return the score adjustments shown on each card: club effect (bonus, penalty or neutral) and small-sample discount."""

    def to_adjustment_pct(factor: Column) -> Column:
        return rint(F.abs(factor - 1) * 100).cast("INT")

    club_coef = col("club_coef")
    reliability = col("reliability")
    club_effect = first_matching_label(
        {"bonus": club_coef > 1.02, "penalty": club_coef < 0.98}, otherwise="neutral"
    )
    effects = {
        "club_effect": club_effect,
        "club_pct": when(club_effect == "neutral", 0).otherwise(
            to_adjustment_pct(club_coef)
        ),
        "discount_pct": when(reliability >= 0.99, 0).otherwise(
            to_adjustment_pct(reliability)
        ),
    }
    output_columns = (
        "stat_id",
        "player_name",
        "raw_score",
        "reliability",
        "club_coef",
        "club_factor",
        "score",
    )
    return _round_display_factors(scored).select(*output_columns, *named(effects))


def resolve_card_slugs(scored: DataFrame) -> DataFrame:
    """Return each named card's slug and the card it resolves to. Slug collisions resolve to the highest-ranked card."""
    named_cards = scored.select("stat_id", "player_name", "score").filter(
        "player_name IS NOT NULL"
    )
    cards = materialize(named_cards.withColumn("slug", slug("player_name")))
    slug_targets = cards.groupBy("slug").agg(
        min_by("stat_id", struct(-col("score"), "stat_id")).alias("opens_stat_id"),
        count("*").alias("cards_with_slug"),
    )
    return (
        lookup_join(cards, slug_targets, "slug", spread_by="stat_id")
        .select("stat_id", "player_name", "slug", "opens_stat_id", "cards_with_slug")
        .withColumn("reachable", col("stat_id") == col("opens_stat_id"))
    )


def paginate_cards(cards: DataFrame, num_pages: int) -> DataFrame:
    """Return the first ``num_pages`` pages for each showcase facet, along with the facet's total card count."""
    position_filters = {
        position: col("pos") == position for position in OUTFIELD_POSITIONS
    }
    facets = {"ALL": lit(True), **position_filters, "U19": col("age") <= 19}
    faceted_cards = cards.withColumn("facet", explode(all_matching_labels(facets)))
    totals = faceted_cards.groupBy("facet").agg(count("*").alias("facet_total"))
    return (
        leaders(faceted_cards, ["facet"], ["rank"], num_pages * CARDS_PER_PAGE, "place")
        .withColumn("page_no", ceil(col("place") / CARDS_PER_PAGE).cast("INT"))
        .join(totals, "facet")
        .select(
            "facet",
            "place",
            "page_no",
            "rank",
            "name",
            "pos",
            "age",
            "score",
            "photo",
            "facet_total",
        )
    )
