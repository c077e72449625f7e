"""Score calibration: check caps against the season's data and measure how scoring choices affect the ranking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    equal_null,
    inline,
    lit,
    percentile,
    percentile_approx,
    try_divide,
    when,
)

from touchline.functions.expressions import first_matching_label, named, record
from touchline.operators.frames import collect_at_most, create_local_df
from touchline.operators.ranking import rank_by_scores
from touchline.operators.scorecard import MAX_TERMS, Scorecard
from touchline.operators.scoring import (
    DEFAULT_AGE_BAND,
    compute_contributions,
    final_score,
    reliability,
    with_scores,
    with_warehouse_scores,
)

# Only the top players in a role should reach a cap.
CAP_QUANTILE = 0.95
# The sketch's rank error is at most the number of values divided by this.
SKETCH_ACCURACY = 2000

# Maps each score variant to the single coefficient it retains.
VARIANTS = {"no_reliability": "club_factor", "no_club": "reliability"}


def get_tuned_metric_values(scored: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return ``term_id``, ``cap`` and ``metric_value`` for each scored row and each tuned term of its role."""
    return (
        scorecard.tuned()
        .rows_per_term(scored)
        .select("term.term_id", "term.cap", "metric_value")
    )


def join_to_tuned_terms(stats: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Left join the scorecard's tuned terms to ``stats`` on ``term_id``."""
    term_rows = [
        (term.term_id, term.role_code, term.metric, term.cap)
        for term in scorecard.tuned().terms
    ]
    terms = create_local_df(
        stats.sparkSession,
        term_rows,
        "term_id BIGINT, role_code STRING, metric STRING, cap DOUBLE",
    )
    return terms.join(stats, "term_id", "left")


def cap_statistics(scored: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute each tuned metric's range and exact 95th percentile. Rates have two decimals, so a histogram suffices."""
    value = col("metric_value")
    frequency = col("count")
    histogram = (
        get_tuned_metric_values(scored, scorecard)
        .groupBy("term_id", "cap", value)
        .count()
    )
    stats = histogram.groupBy("term_id").agg(
        F.sum(frequency).alias("value_count"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        percentile(value, CAP_QUANTILE, frequency).alias("p95"),
        F.sum(when(value >= col("cap"), frequency)).alias("at_cap"),
    )
    return join_to_tuned_terms(stats, scorecard).fillna(0, ["value_count", "at_cap"])


def cap_estimates(scored: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Estimate each tuned metric's 95th percentile with a mergeable sketch, in a single aggregation."""
    estimate = percentile_approx("metric_value", CAP_QUANTILE, SKETCH_ACCURACY)
    per_term = get_tuned_metric_values(scored, scorecard).groupBy("term_id")
    stats = per_term.agg(
        count("*").alias("value_count"), estimate.alias("p95_estimate")
    )
    return join_to_tuned_terms(stats, scorecard).drop("cap").fillna(0, ["value_count"])


def recalibrate(scored: DataFrame, scorecard: Scorecard) -> Scorecard:
    """Return the scorecard with each tuned cap set to its 95th percentile, rounded to one decimal, if that is positive."""
    # The first rounding removes interpolation error that would make a value such as 2.25 round down.
    caps = cap_statistics(scored, scorecard).select(
        "term_id", F.round(F.round("p95", 6), 1).alias("new_cap")
    )
    return scorecard.with_caps(
        dict(collect_at_most(caps.filter("new_cap > 0"), MAX_TERMS, "caps"))
    )


def term_score_shares(scored: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute the mean share of each term's maximum points that players earn, and the mean raw score of its role."""
    return (
        compute_contributions(scored, scorecard)
        .groupBy("term_id", "role_code", "metric", "max_points")
        .agg(count("*").alias("scored_rows"), avg("points").alias("mean_points"))
        .withColumn("earned_share", try_divide("mean_points", "max_points"))
        .withColumn(
            "role_points", F.sum("mean_points").over(Window.partitionBy("role_code"))
        )
    )


def rank_shift_without_coefficients(scored: DataFrame) -> DataFrame:
    """Return two rows per scored row: its score and rank without reliability, and without the club factor."""
    variants = {
        name: final_score(coefficient) for name, coefficient in VARIANTS.items()
    }
    rank_columns = {"overall_rank": "score"} | {
        f"{name}_rank": name for name in VARIANTS
    }
    variant_structs = [
        record(
            variant=lit(name), variant_score=col(name), variant_rank=col(f"{name}_rank")
        )
        for name in VARIANTS
    ]
    return (
        rank_by_scores(
            scored.select("stat_id", "age", "score", *named(variants)), rank_columns
        )
        .select("*", inline(array(*variant_structs)))
        .select(
            "stat_id",
            "variant",
            "age",
            "score",
            "overall_rank",
            "variant_score",
            "variant_rank",
        )
        .withColumn("places_gained", col("overall_rank") - col("variant_rank"))
    )


def rank_shift_by_age(scored: DataFrame) -> DataFrame:
    """Compute the rank gain per age from age-specific reliability, relative to using the adult divisor for all ages."""
    both_scores = (
        scored.withColumn(
            "flat_reliability", reliability(DEFAULT_AGE_BAND.minutes_divisor)
        )
        .withColumn("flat_score", final_score("flat_reliability", "club_factor"))
        .select(
            "stat_id", "age", "score", "reliability", "flat_score", "flat_reliability"
        )
    )
    ranked = rank_by_scores(
        both_scores, {"overall_rank": "score", "flat_rank": "flat_score"}
    )
    rank_gain = col("flat_rank") - col("overall_rank")
    return ranked.groupBy("age").agg(
        count("*").alias("scored_rows"),
        avg("reliability").alias("mean_reliability"),
        avg("flat_reliability").alias("mean_flat_reliability"),
        avg(rank_gain).alias("mean_places_gained"),
        F.max(rank_gain).alias("most_places_gained"),
    )


def compare_scorecards(scored: DataFrame, new_scorecard: Scorecard) -> DataFrame:
    """Compare each row's current score and rank with those under ``new_scorecard``."""
    rescored = with_scores(
        scored.withColumnRenamed("score", "old_score"), new_scorecard
    )
    both_scores = rescored.selectExpr(
        "stat_id", "role_code", "old_score AS score", "score AS new_score"
    )
    return (
        rank_by_scores(both_scores, {"overall_rank": "score", "new_rank": "new_score"})
        .select(
            "stat_id", "role_code", "score", "overall_rank", "new_score", "new_rank"
        )
        .withColumn("places_gained", col("overall_rank") - col("new_rank"))
    )


def warehouse_drift(scores: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return rows whose score or within-position rank differs between the view and the warehouse mart."""
    rescored = with_warehouse_scores(
        scores.withColumnRenamed("score", "view_score"), scorecard
    )
    both_scores = rescored.select(
        "stat_id",
        "player_name",
        "position",
        "view_score",
        col("score").alias("mart_score"),
    )
    ranked = rank_by_scores(
        both_scores,
        {"view_rank": "view_score", "mart_rank": "mart_score"},
        by=["position"],
    )
    causes = {
        "score": ~equal_null("view_score", "mart_score"),
        "displaced": ~equal_null("view_rank", "mart_rank"),
    }
    return ranked.withColumn("cause", first_matching_label(causes)).filter(
        "cause IS NOT NULL"
    )
