"""Data quality rules that a season must pass before it is published.

A row-level rule is a condition that is true for an invalid row; null is not a violation. The same conditions drive
the violation report, the quality gate and the repair step, and all rules for a table share a single scan.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    try_divide,
    when,
)

from touchline.domain import (
    COVERAGE_TARGET,
    DEFAULT_MATCHDAYS,
    OUTFIELD_POSITIONS,
    POSITIONS,
)
from touchline.functions.expressions import (
    case_when,
    all_matching_labels,
    record,
    sum_or_zero,
    without_nan,
)
from touchline.functions.fields import age_in_years
from touchline.functions.populations import has_xg, is_regular
from touchline.operators.calibration import join_to_tuned_terms, get_tuned_metric_values
from touchline.operators.clubs import MAX_COEFFICIENT, MIN_COEFFICIENT
from touchline.operators.frames import union_all
from touchline.operators.joins import lookup_join
from touchline.operators.scorecard import Scorecard

Rules = dict[str, Column]

# Older loads summed same-name players and mid-season transfers, so this rule is known to fail and must not block.
WARNING_RULES = ("match_volume",)
# Minimum shots to evaluate accuracy, and the share of those accuracies that must be strictly between 0 and 1.
MIN_SHOTS_FOR_ACCURACY = 5
ACCURACY_SPREAD_THRESHOLD = 0.8
# Maximum ratio of a cap to the highest value observed for its role. A higher cap compresses the term's scores.
CAP_HEADROOM = 1.3


class ShareRule(NamedTuple):
    """A ratio-based rule on facts: the rows to check, the violation condition and the test on ``observed``."""

    checked: Column
    broken: Column
    passes: Column


def _accuracy() -> Column:
    return when(
        col("shots") >= MIN_SHOTS_FOR_ACCURACY, try_divide("shots_on_target", "shots")
    )


def _fact_value_rules() -> Rules:
    return {
        "on_target_above_shots": col("shots_on_target") > col("shots"),
        "accuracy_range": ~_accuracy().between(0, 1),
        "nineties_mismatch": F.abs(without_nan("nineties") - col("minutes") / 90)
        > 0.05,
        "npxg_above_xg": without_nan("npxg") > without_nan("xg") + 0.01,
        "match_volume": (col("minutes") < 0)
        | (col("matches_played") > DEFAULT_MATCHDAYS),
    }


def fact_rules() -> Rules:
    """Return the rules for facts. Apply ``with_parent_flag`` against players first."""
    return {"fact_orphan": isnull("has_parent"), **_fact_value_rules()}


def player_rules() -> Rules:
    """Return the rules for players. Apply ``with_parent_flag`` against teams first."""
    return {
        "player_orphan": isnull("has_parent"),
        "position_value": ~col("position").isin(*POSITIONS),
        "age_format": col("age").contains("-"),
        "age_range": ~age_in_years("age").between(14, 45),
    }


def _coefficient_rules() -> Rules:
    return {"coef_range": ~col("club_coef").between(MIN_COEFFICIENT, MAX_COEFFICIENT)}


def _score_rules() -> Rules:
    raw_score = col("raw_score")
    score = col("score")
    return {
        "raw_range": ~raw_score.between(0, 10),
        "score_band": ~score.between(0, raw_score * MAX_COEFFICIENT + 0.05),
        "factor_side": (col("club_coef") - 1) * (col("club_factor") - 1) < 0,
    }


def _share_rules() -> dict[str, ShareRule]:
    """Return rules that detect upstream integer division (accuracies of 0 or 1) and bad name matching (low coverage)."""
    accuracy = _accuracy()
    observed = col("observed")
    is_extreme = (accuracy <= 0) | (accuracy >= 1)
    return {
        "accuracy_spread": ShareRule(
            accuracy.isNotNull(), is_extreme, observed > ACCURACY_SPREAD_THRESHOLD
        ),
        "xg_coverage": ShareRule(is_regular(), ~has_xg(), observed >= COVERAGE_TARGET),
    }


def _mart_rules() -> Rules:
    return {
        "player_id_not_null": isnull("player_id"),
        "player_name_not_null": isnull("player_name"),
        "score_range": ~col("score").between(0, 10),
        "position_accepted": ~col("position").isin(*OUTFIELD_POSITIONS),
    }


def with_parent_flag(
    df: DataFrame, parents: DataFrame, join_key: str, row_id: str
) -> DataFrame:
    """Add ``has_parent`` for the orphan rules: true if ``join_key`` exists in ``parents``, otherwise null."""
    return lookup_join(
        df,
        parents.select(join_key, lit(True).alias("has_parent")),
        join_key,
        spread_by=row_id,
    )


def _count_per_player(df: DataFrame, conditions: Rules) -> DataFrame:
    """Return ``row_count`` per ``player_id``, plus one column per condition counting the matching rows."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.groupBy("player_id").agg(F.count("*").alias("row_count"), *counts)


def _is_duplicate_player() -> Column:
    return isnotnull("player_id") & (col("row_count") > 1)


def _find_violations(df: DataFrame, rules: Rules, row_id: str) -> DataFrame:
    return df.select(
        explode(all_matching_labels(rules)).alias("rule"), col(row_id).alias("row_ref")
    )


def violations(
    facts: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    coefficients: DataFrame,
    scored: DataFrame,
) -> DataFrame:
    """Return one row per violated rule and failing row ID."""
    violation_dfs = [
        _find_violations(
            with_parent_flag(facts, players, "player_id", "stat_id"),
            fact_rules(),
            "stat_id",
        ),
        _find_violations(
            _count_per_player(facts, {}),
            {"repeated_player": _is_duplicate_player()},
            "player_id",
        ),
        _find_violations(
            with_parent_flag(players, teams, "team_id", "player_id"),
            player_rules(),
            "player_id",
        ),
        _find_violations(coefficients, _coefficient_rules(), "team_id"),
        _find_violations(scored, _score_rules(), "stat_id"),
    ]
    return union_all(violation_dfs)


def _check_weights(scorecards: DataFrame) -> DataFrame:
    return (
        scorecards.groupBy("scorecard", "role_code")
        .agg(
            F.min("term_id").alias("term_id"),
            F.round(F.sum("weight"), 4).alias("observed"),
        )
        .withColumns(
            {
                "rule": lit("weights_total"),
                "passed": col("observed").between(0.999, 1.001),
            }
        )
    )


def _check_caps(scored: DataFrame, scorecard: Scorecard) -> DataFrame:
    maxima = (
        get_tuned_metric_values(scored, scorecard)
        .groupBy("term_id")
        .agg(F.max("metric_value").alias("observed"))
    )
    is_reachable = col("cap") <= nullifzero("observed") * CAP_HEADROOM
    return (
        join_to_tuned_terms(maxima, scorecard)
        .withColumns({"rule": lit("caps_reachable"), "scorecard": lit(scorecard.name)})
        .withColumn("passed", coalesce(is_reachable, lit(True)))
    )


def check_scorecards(
    scorecards: DataFrame, scorecard: Scorecard, scored: DataFrame
) -> DataFrame:
    """Check that weights sum to 1 for every scorecard and role, and that the caps of ``scorecard`` are reachable."""
    checks = _check_weights(scorecards).unionByName(
        _check_caps(scored, scorecard), allowMissingColumns=True
    )
    return checks.select(
        "rule", "term_id", "scorecard", "role_code", "metric", "observed", "passed"
    )


def _aggregate_rule_counts(
    df: DataFrame, count_exprs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate ``{rule: (checked, violations)}`` aggregate expressions and return one row per rule."""
    entries = [
        record(rule=lit(rule), checked=checked, violations=failed)
        for rule, (checked, failed) in count_exprs.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline_outer("entries"))


def _count_row_violations(df: DataFrame, rules: Rules) -> DataFrame:
    return _aggregate_rule_counts(
        df,
        {
            name: (F.count("*"), count_if(condition))
            for name, condition in rules.items()
        },
    )


def _count_fact_violations(
    facts: DataFrame, players: DataFrame, share_rules: Mapping[str, ShareRule]
) -> DataFrame:
    """Count fact violations, pre-aggregating by player to check uniqueness and avoid skew in the orphan join."""
    conditions, total_rows = _fact_value_rules(), sum_or_zero("row_count")
    count_exprs = {
        "fact_orphan": (
            total_rows,
            sum_or_zero(when(isnull("has_parent"), col("row_count"))),
        ),
        "repeated_player": (F.count("player_id"), count_if(_is_duplicate_player())),
        **{name: (total_rows, sum_or_zero(name)) for name in conditions},
    }
    for name, rule in share_rules.items():
        conditions |= {
            f"{name}_checked": rule.checked,
            name: rule.checked & rule.broken,
        }
        count_exprs[name] = sum_or_zero(f"{name}_checked"), sum_or_zero(name)
    player_keys = players.select("player_id", lit(True).alias("has_parent"))
    return _aggregate_rule_counts(
        _count_per_player(facts, conditions).join(player_keys, "player_id", "left"),
        count_exprs,
    )


def gate(
    facts: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    coefficients: DataFrame,
    scored: DataFrame,
    scorecards: DataFrame,
    scorecard: Scorecard,
) -> DataFrame:
    """Return one row per rule with its severity, checked and violation counts, and whether it passed."""
    share_rules = _share_rules()
    failed = ~col("passed")
    count_dfs = [
        _count_fact_violations(facts, players, share_rules),
        _count_row_violations(
            with_parent_flag(players, teams, "team_id", "player_id"), player_rules()
        ),
        _count_row_violations(coefficients, _coefficient_rules()),
        _count_row_violations(scored, _score_rules()),
        _count_row_violations(
            _check_weights(scorecards.filter(col("scorecard") == scorecard.name)),
            {"weights_total": failed},
        ),
        _count_row_violations(
            _check_caps(scored, scorecard), {"caps_reachable": failed}
        ),
    ]
    rule = col("rule")
    checked_count = col("checked")
    violation_count = col("violations")
    severity = when(rule.isin(*WARNING_RULES), "warn").otherwise("block")
    passed = case_when(
        ((rule == name, share_rule.passes) for name, share_rule in share_rules.items()),
        otherwise=violation_count == 0,
    )
    return (
        union_all(count_dfs)
        .select(rule, severity.alias("severity"), checked_count, violation_count)
        .withColumn(
            "observed",
            when(
                rule.isin(*share_rules),
                try_divide(checked_count - violation_count, checked_count),
            ),
        )
        .withColumn("passed", coalesce(passed, lit(False)))
    )


def check_mart(mart: DataFrame) -> DataFrame:
    """Run the five warehouse tests: unique player ID, non-null ID, non-null name, score in range, no goalkeepers."""
    rules = _mart_rules()
    total_rows = sum_or_zero("row_count")
    violation_counts = {"player_id_unique": count_if(_is_duplicate_player())} | {
        name: sum_or_zero(name) for name in rules
    }
    results = _aggregate_rule_counts(
        _count_per_player(mart, rules),
        {name: (total_rows, count) for name, count in violation_counts.items()},
    )
    return results.withColumnRenamed("rule", "test").withColumn(
        "passed", col("violations") == 0
    )
