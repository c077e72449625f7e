"""Plain SQL equivalents of the leaderboards and reports; see ``shared_sql``."""

from touchline.plans.scores_sql import PLAYER_SCORES, SCORED
from touchline.plans.shared_sql import known, rounded, round_half_even

TOP_PER_POSITION = f"""
SELECT position, row_number() OVER (PARTITION BY position ORDER BY overall_rank)::INTEGER AS position_rank,
       stat_id, player_name, age, mf_type, team_name, competition, minutes, score
FROM ({SCORED}) QUALIFY position_rank <= 10"""

OVERALL_RANK = (
    f"SELECT stat_id, player_name, position, score, overall_rank FROM ({SCORED})"
)

TOP_ATTACKING_MIDFIELDERS = f"""
SELECT row_number() OVER (ORDER BY overall_rank)::INTEGER AS place, stat_id, player_name, age, team_name, competition,
       minutes, goals_p90, assists_p90, shots_p90, fouls_drawn_p90, score
FROM ({SCORED}) WHERE mf_type = 'MF_OFF' QUALIFY place <= 12"""

SCORES_BY_DETAILED_ROLE = f"""
SELECT stat_id, row_number() OVER (ORDER BY overall_rank) AS place, player_name, age, team_name, role_code, minutes,
       assists_p90, goals_p90, shots_p90, score
FROM ({SCORED}) WHERE player_id IN (SELECT player_id FROM dim_player WHERE position_detail = 'AM')"""

FINISHING_REPORT = f"""
SELECT stat_id, player_name, position, team_name, np_goals_p90, npxg_p90,
       {rounded("np_goals_p90 - npxg_p90", 2)} AS gap, {known("npxg")} IS NOT NULL AS has_npxg
FROM ({PLAYER_SCORES}) JOIN (SELECT stat_id, npxg FROM fact_stats) USING (stat_id)
WHERE minutes >= 200"""


def _percentile(column: str) -> str:
    rank = f"rank() OVER (PARTITION BY role_code ORDER BY {column})"
    tie_count = f"count(*) OVER (PARTITION BY role_code, {column})"
    return (
        round_half_even(
            f"({rank} + ({tie_count} - 1) / 2) / count(*) OVER (PARTITION BY role_code) * 100",
            0,
        )
        + "::INTEGER"
    )


UNDERVALUED_PLAYERS = f"""
WITH valued AS MATERIALIZED (
    SELECT stat_id, s.player_name, team_name, role_code, score,
           TRY_CAST(market_value[2:-2] AS DOUBLE) / if(market_value LIKE '%k', 1000, 1) AS value_millions
    FROM ({SCORED}) s JOIN dim_player USING (player_id)
    WHERE market_value SIMILAR TO '€[0-9]+([.][0-9]+)?[km]'
)
SELECT *, {_percentile("score")} AS score_percentile, {_percentile("value_millions")} AS value_percentile,
       score_percentile - value_percentile AS gap
FROM valued"""
