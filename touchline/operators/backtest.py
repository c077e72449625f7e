"""Backtest how well the prior season's score predicts the next season's playing time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sqrt,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from touchline.domain import XG_METRICS, OUTFIELD_POSITIONS
from touchline.functions.expressions import constant, round_half_even
from touchline.functions.names import folded
from touchline.functions.populations import is_regular, is_young
from touchline.operators.cleaning import ensure_columns
from touchline.operators.frames import in_new_method, create_local_df, materialize_all
from touchline.operators.joins import lookup_join
from touchline.operators.metrics import minutes_share, with_metrics
from touchline.operators.name_join import find_similar_names
from touchline.operators.ranking import first_per_key
from touchline.operators.scorecard import Scorecard
from touchline.operators.scoring import (
    AGE_BANDS,
    age_band_value,
    meets_minimum_minutes,
    reliability,
    role_columns,
    filter_scored,
)
from touchline.operators.statistics import (
    fit_two_feature_ols,
    join_pair_names,
    pearson,
    rank_correlation,
    stack_pairs,
)
from touchline.operators.style_space import FEATURES

# Minimum name similarity for treating rows from two seasons as the same player.
SAME_PLAYER_RATIO = 85
# The backtest uses the same minutes divisor for reliability at every age.
RELIABILITY_DIVISOR = 3000.0
# Row counts below which a result is flagged as a small sample, or a per-position or regression result is omitted.
SMALL_SAMPLE_THRESHOLD = 15
MIN_ROWS = 10

SCOPES = ("ALL", *OUTFIELD_POSITIONS)
PANEL_COLUMNS = (
    "row_id",
    "player_name",
    "matched_name",
    "position",
    "score",
    "prior_min_pct",
    "next_min_pct",
    "delta_min_pct",
)
# In order: the main backtest pair, the mean reversion effect, and the score against a target free of that effect.
REVERSION_PAIRS = (
    ("score", "delta_min_pct"),
    ("prior_min_pct", "delta_min_pct"),
    ("score", "next_min_pct"),
)

REPEATABILITY_RATES = [feature for feature in FEATURES if feature.endswith("_p90")]
# Bucket width for prior-season minutes, and the lower bound of the final, open-ended bucket.
MINUTES_STEP, LAST_MINUTES_BAND = 300, 1500


def align_to_fact_schema(season: DataFrame) -> DataFrame:
    """Add the fact table columns that are missing from a flat season."""
    return ensure_columns(season, dict.fromkeys(XG_METRICS, "DOUBLE")).withColumn(
        "points_per_match", lit(0.0)
    )


def score_prior_season(
    season: DataFrame, scorecard: Scorecard, *extra_columns: Column
) -> DataFrame:
    """Score the young players of a flat season. It has no team points or expected goals, so there is no club term."""
    defence = col("tackles_p90") + col("interceptions_p90")
    attack = col("goals_p90") + col("assists_p90")
    scores = (
        with_metrics(align_to_fact_schema(season), round_half_even)
        .filter(is_young())
        .withColumns(
            {**role_columns(defence, attack), "age_bonus": age_band_value("bonus")}
        )
        .transform(in_new_method)
        .withColumn(
            "raw_score",
            when(meets_minimum_minutes(), round_half_even(scorecard.total(), 1)),
        )
        .withColumn(
            "score",
            round_half_even(col("raw_score") * reliability(RELIABILITY_DIVISOR), 1),
        )
    )
    output_columns = (
        "row_id",
        "player_name",
        "position",
        "role_code",
        "age",
        "minutes",
        "min_pct",
        "raw_score",
        "score",
    )
    return filter_scored(scores).select(*output_columns, *extra_columns)


def _aggregate_stored_names(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Return the first spelling of each lowercased name (``match``) and that spelling's mean playing-time share."""
    spellings = (
        facts.join(players.filter("player_name IS NOT NULL"), "player_id")
        .groupBy(col("player_name").alias("matched_name"))
        .agg(
            F.min("stat_id").alias("first_stat_id"),
            avg(minutes_share(round_half_even)).alias("share"),
        )
        .withColumn("match", lower("matched_name"))
    )
    return first_per_key(spellings, ["match"], "first_stat_id")


def link_to_stored_season(
    prior_scores: DataFrame, facts: DataFrame, players: DataFrame
) -> DataFrame:
    """Add the most similar stored name (``matched_name``, ``name_ratio``) and its ``share``, or nulls if unmatched.

    Most names match exactly across seasons, so only the remainder go through the similarity join.
    """
    prior = prior_scores.withColumn("name", lower("player_name"))
    prior, stored = materialize_all(prior, _aggregate_stored_names(facts, players))
    exact_lookup = stored.withColumns({"name": col("match"), "name_ratio": lit(100.0)})
    unmatched_names = (
        prior.select("name").dropna().distinct().join(exact_lookup, "name", "left_anti")
    )
    fuzzy_matches = find_similar_names(
        unmatched_names, stored.select("match"), SAME_PLAYER_RATIO
    )
    fuzzy_lookup = first_per_key(
        fuzzy_matches.join(stored, "match"),
        ["name"],
        -col("name_ratio"),
        "first_stat_id",
    )
    return lookup_join(
        prior, exact_lookup.unionByName(fuzzy_lookup), "name", spread_by="row_id"
    ).drop("name", "match", "first_stat_id")


def build_panel(linked: DataFrame, *extra_columns: str) -> DataFrame:
    """Return matched rows with both seasons' playing-time shares and their delta, rounded so that equal changes tie."""
    prior_share = col("min_pct")
    next_share = col("share")
    shares = {
        "prior_min_pct": prior_share,
        "next_min_pct": F.round(next_share, 6),
        "delta_min_pct": F.round(next_share - prior_share, 6),
    }
    return (
        linked.filter(next_share.isNotNull())
        .withColumns(shares)
        .select(*PANEL_COLUMNS, *extra_columns)
    )


def _explode_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("scope", explode(array(lit("ALL"), "position")))


def _fill_missing_scopes(stats: DataFrame, *count_columns: str) -> DataFrame:
    """Left join all scopes to ``stats``, filling ``count_columns`` with 0 for scopes that have no rows."""
    scopes = create_local_df(
        stats.sparkSession, [(scope,) for scope in SCOPES], "scope STRING"
    )
    return scopes.join(stats, "scope", "left").fillna(0, list(count_columns))


def backtest_summary(linked: DataFrame) -> DataFrame:
    """Compute attrition and the correlation of score with change in playing-time share, overall and per position."""
    points = _explode_scopes(build_panel(linked)).selectExpr(
        "scope", "score AS x", "delta_min_pct AS y"
    )
    correlations = rank_correlation(
        points, "scope", when(col("scope") == "ALL", 3).otherwise(MIN_ROWS)
    )
    per_scope = _explode_scopes(linked).groupBy("scope")
    counts = per_scope.agg(
        count("*").alias("scored_rows"), count("share").alias("panel_rows")
    )
    return (
        _fill_missing_scopes(counts, "scored_rows", "panel_rows")
        .withColumn("attrition", 1 - try_divide("panel_rows", "scored_rows"))
        .withColumn("small_sample", col("panel_rows") < SMALL_SAMPLE_THRESHOLD)
        .join(
            correlations.select("scope", "spearman_r", "p_value", "slope", "intercept"),
            "scope",
            "left",
        )
    )


def compare_attrition_scores(linked: DataFrame) -> DataFrame:
    """Compare prior-season scores of players retained in and lost from the panel, overall and per position.

    ``welch_t`` is the difference in means in standard errors. A magnitude above about 2 indicates attrition bias.
    """
    panel_score = when(isnotnull("share"), col("score"))
    lost_score = when(isnull("share"), col("score"))
    std_error = sqrt(
        try_divide(var_samp(panel_score), count(panel_score))
        + try_divide(var_samp(lost_score), count(lost_score))
    )
    per_scope = _explode_scopes(linked).groupBy("scope")
    stats = per_scope.agg(
        count(panel_score).alias("panel_rows"),
        count(lost_score).alias("lost_rows"),
        avg(panel_score).alias("panel_mean_score"),
        avg(lost_score).alias("lost_mean_score"),
        try_divide(avg(panel_score) - avg(lost_score), std_error).alias("welch_t"),
    )
    return _fill_missing_scopes(stats, "panel_rows", "lost_rows")


def mean_reversion(panel: DataFrame) -> DataFrame:
    """Compute rank correlations that separate predictive signal from mean reversion (a high share can only fall)."""
    correlations = rank_correlation(stack_pairs(panel, REVERSION_PAIRS), "pair")
    labelled = join_pair_names(correlations, REVERSION_PAIRS, "x_name", "y_name")
    return labelled.select(
        "x_name",
        "y_name",
        zeroifnull("row_count").alias("panel_rows"),
        "spearman_r",
        "p_value",
    )


def regress_next_share(panel: DataFrame) -> DataFrame:
    """Regress next season's playing-time share on the score and the prior share, overall and per position."""
    fits = fit_two_feature_ols(
        _explode_scopes(panel),
        "scope",
        "next_min_pct",
        "score",
        "prior_min_pct",
        MIN_ROWS,
    )
    column_renames = {
        "row_count": "panel_rows",
        "first_coef": "score_coef",
        "second_coef": "prior_coef",
    }
    return _fill_missing_scopes(fits.withColumnsRenamed(column_renames), "panel_rows")


def _filter_unique_names(metrics: DataFrame, *columns: str) -> DataFrame:
    """Return the rates and ``columns`` of rows whose normalized name (``folded``) occurs exactly once."""
    per_name = metrics.withColumn("folded", folded("player_name")).groupBy("folded")
    agg_exprs = (
        any_value(column).alias(column) for column in (*columns, *REPEATABILITY_RATES)
    )
    return (
        per_name.agg(count("*").alias("rows"), *agg_exprs)
        .filter("rows = 1")
        .drop("rows")
    )


def repeatability(prior_metrics: DataFrame, next_metrics: DataFrame) -> DataFrame:
    """Compute each rate's season-to-season correlation by position and by prior-season age and minutes bands."""
    minutes_band = least(
        col("minutes") - col("minutes") % MINUTES_STEP, lit(LAST_MINUTES_BAND)
    )
    prior_season = _filter_unique_names(prior_metrics, "age", "minutes").filter(
        "age IS NOT NULL AND minutes > 0"
    )
    prior_season = prior_season.select(
        "folded",
        least(greatest("age", lit(min(AGE_BANDS))), lit(max(AGE_BANDS))).alias(
            "age_band"
        ),
        minutes_band.cast("INT").alias("minutes_from"),
        *(col(rate).alias(f"prior_{rate}") for rate in REPEATABILITY_RATES),
    )
    next_season = _filter_unique_names(next_metrics, "position", "minutes")
    paired = prior_season.join(
        next_season.filter(is_regular() & col("position").isin(*OUTFIELD_POSITIONS)),
        "folded",
    )
    group_keys = ("position", "age_band", "minutes_from")
    stacked = stack_pairs(
        paired, [(f"prior_{rate}", rate) for rate in REPEATABILITY_RATES], group_keys
    )
    return stacked.groupBy(
        get(constant(REPEATABILITY_RATES, "ARRAY<STRING>"), "pair").alias("metric"),
        *group_keys,
    ).agg(
        count("*").alias("pair_rows"),
        when(count("*") > 2, pearson("x", "y")).alias("pearson_r"),
    )
