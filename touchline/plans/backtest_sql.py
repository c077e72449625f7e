"""Plain SQL equivalents of the prior-season scoring and rate repeatability jobs; see ``shared_sql``."""

from touchline.plans.ingest_sql import MERGE_PRIOR_SEASON
from touchline.plans.scores_sql import (
    METRIC_VALUE,
    ORDERED_TOTAL,
    PLAYER_METRICS,
    term_points,
)
from touchline.plans.shared_sql import age, folded, known, rounded, round_half_even


def _per_90(total: str) -> str:
    return round_half_even(f"{total} / nullif({known('nineties')}, 0)", 2)


_BACKTEST_TERMS = f"""
WITH young AS (
    SELECT row_id, player_name, position, {age("age")} AS years, minutes,
           {round_half_even("minutes * 100e0 / nullif(matches_played * 90e0, 0)", 1)} AS min_pct,
           {_per_90("goals")} AS goals_p90, {_per_90("assists")} AS assists_p90, {_per_90("shots")} AS shots_p90,
           {_per_90("tackles_won")} AS tackles_p90, {_per_90("interceptions")} AS interceptions_p90,
           {_per_90("fouls_drawn")} AS fouls_drawn_p90, {_per_90("fouls_committed")} AS fouls_committed_p90,
           {_per_90("crosses")} AS crosses_p90, goals_p90 AS np_goals_p90, {_per_90("0")} AS npxg_p90,
           {round_half_even("coalesce(shots_on_target, 0) / nullif(shots, 0)", 3)} AS shot_accuracy,
           NULL::DOUBLE AS xg_p90, NULL::DOUBLE AS xa_p90, 0e0 AS ppm,
           [2.0e0, 1.7e0, 1.4e0, 1.1e0][greatest(years, 17) - 16] AS age_bonus,
           CASE WHEN position <> 'MF' THEN position
                WHEN tackles_p90 + interceptions_p90 > (goals_p90 + assists_p90) * 3 THEN 'MF_DEF'
                ELSE 'MF_OFF' END AS role_code
    FROM ({MERGE_PRIOR_SEASON})
    WHERE years <= 20 AND minutes >= CASE position WHEN 'FW' THEN 300 WHEN 'MF' THEN 400 WHEN 'DF' THEN 500 END
), earned AS (
    SELECT row_id, term_id, weight, {METRIC_VALUE} AS metric_value, {term_points()} AS points
    FROM young JOIN scorecards USING (role_code) WHERE scorecard = 'backtest'
), totals AS (
    SELECT row_id, {ORDERED_TOTAL} AS earned_points FROM earned GROUP BY row_id
)"""

UNWEIGHTED_POINTS = f"""{_BACKTEST_TERMS}
SELECT row_id, list(points / weight ORDER BY term_id) AS features FROM earned GROUP BY row_id"""

BACKTEST_SCORES = f"""{_BACKTEST_TERMS}
SELECT row_id, player_name, position, role_code, years AS age, minutes, min_pct,
       {round_half_even("earned_points", 1)} AS raw_score,
       {round_half_even("raw_score * least(1, 0.5e0 + minutes / 3000)", 1)} AS score
FROM young JOIN totals USING (row_id) WHERE earned_points IS NOT NULL"""

_RATE_TOTALS = {
    "goals_p90": "goals",
    "assists_p90": "assists",
    "shots_p90": "shots",
    "tackles_p90": "tackles_won",
    "interceptions_p90": "interceptions",
    "fouls_drawn_p90": "fouls_drawn",
}


def _rate_pair_struct(rate: str) -> str:
    prior_rate = rounded(
        f"earlier.{_RATE_TOTALS[rate]} / nullif({known('earlier.nineties')}, 0)", 2
    )
    return f"{{metric: '{rate}', x: {prior_rate}, y: later.{rate}}}"


def _filter_unique_names(table: str) -> str:
    return f"FROM {table} WHERE name_key IN (SELECT name_key FROM {table} GROUP BY name_key HAVING count(*) = 1)"


RATE_REPEATABILITY = f"""
WITH last_season AS MATERIALIZED (SELECT *, {folded("player_name")} AS name_key FROM ({MERGE_PRIOR_SEASON})),
this_season AS MATERIALIZED (SELECT *, {folded("player_name")} AS name_key FROM ({PLAYER_METRICS})),
paired AS (
    SELECT later.position, least(greatest({age("earlier.age")}, 17), 20) AS age_band,
           least(earlier.minutes // 300 * 300, 1500)::INTEGER AS minutes_from,
           unnest([{", ".join(map(_rate_pair_struct, _RATE_TOTALS))}], recursive := true)
    FROM ({_filter_unique_names("last_season")}) AS earlier
    JOIN ({_filter_unique_names("this_season")}) AS later USING (name_key)
    WHERE {age("earlier.age")} IS NOT NULL AND earlier.minutes > 0
      AND later.minutes >= 200 AND later.position IN ('FW', 'MF', 'DF')
)
SELECT metric, position, age_band, minutes_from, count(*) AS pair_rows,
       if(count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson_r
FROM paired WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL"""
