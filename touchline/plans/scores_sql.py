"""Plain SQL equivalents of the scoring jobs; see ``shared_sql``."""

from touchline.plans.shared_sql import age, known, rounded, round_half_even

CLUB_COEFFICIENTS = f"""
WITH clubs AS (
    SELECT team_id, team_name,
           if(competition IN ('fr Ligue 1', 'FRA-Ligue 1', 'de Bundesliga', 'GER-Bundesliga'), 34, 38) AS rounds,
           {round_half_even("points / rounds", 2)} AS points_per_match
    FROM dim_team JOIN team_points USING (team_name)
), spread AS (
    SELECT *, min(points_per_match) OVER () AS low, max(points_per_match) OVER () AS high FROM clubs
)
SELECT team_id, team_name, rounds, points_per_match,
       {round_half_even("1.15e0 - 0.45e0 * (points_per_match - low) / nullif(high - low, 0)", 3)} AS club_coef
FROM spread"""


def _per_90(total: str) -> str:
    return rounded(f"{total} / nullif({known('nineties')}, 0)", 2)


PLAYER_METRICS = f"""
SELECT stat_id, player_id, player_name, position, team_id, team_name, competition, {age("age")} AS age,
       minutes, {known("nineties")} AS nineties, matches_played,
       {rounded("minutes * 100e0 / nullif(matches_played * 90e0, 0)", 1)} AS min_pct,
       {rounded(known("points_per_match"), 2)} AS ppm,
       {_per_90("goals")} AS goals_p90,
       {_per_90("assists")} AS assists_p90,
       {_per_90("shots")} AS shots_p90,
       {_per_90("tackles_won")} AS tackles_p90,
       {_per_90("interceptions")} AS interceptions_p90,
       {_per_90("fouls_drawn")} AS fouls_drawn_p90,
       {_per_90("fouls_committed")} AS fouls_committed_p90,
       {_per_90("crosses")} AS crosses_p90,
       {_per_90(known("xg"))} AS xg_p90,
       {_per_90(known("xa"))} AS xa_p90,
       {_per_90(f"coalesce({known('np_goals')}, goals)")} AS np_goals_p90,
       {_per_90(f"coalesce({known('npxg')}, 0)")} AS npxg_p90,
       {rounded("coalesce(shots_on_target, 0) / nullif(shots, 0)", 3)} AS shot_accuracy
FROM fact_stats JOIN dim_player USING (player_id) JOIN dim_team USING (team_id)"""

SCORE_FACTORS = f"""
SELECT stat_id,
       CASE WHEN position <> 'MF' THEN NULL
            WHEN (f.tackles_won + f.interceptions) / nullif(m.nineties, 0)
                 > (f.goals + f.assists) / nullif(m.nineties, 0) * 3 THEN 'MF_DEF'
            ELSE 'MF_OFF' END AS mf_type,
       if(position IN ('FW', 'DF'), position, mf_type) AS role_code,
       [2.0e0, 1.7e0, 1.4e0, 1.1e0][greatest(age, 17) - 16] AS age_bonus,
       if(m.minutes IS NULL, NULL,
          least(1, 0.5e0 + m.minutes / [1200, 1800, 2400, 3000][greatest(age, 17) - 16])) AS reliability,
       coalesce(coef, 1) AS club_coef,
       if(m.minutes IS NULL, NULL, club_coef + (1 - club_coef) * least(0.5e0, m.minutes / 3060) * 0.5e0) AS club_factor
FROM ({PLAYER_METRICS}) m
JOIN fact_stats f USING (stat_id)
LEFT JOIN (SELECT team_id, club_coef AS coef FROM ({CLUB_COEFFICIENTS})) USING (team_id)
WHERE age <= 20 AND position <> 'GK'"""

_COLUMN_METRICS = (
    "goals_p90",
    "assists_p90",
    "shots_p90",
    "tackles_p90",
    "interceptions_p90",
    "fouls_drawn_p90",
    "fouls_committed_p90",
    "crosses_p90",
    "xg_p90",
    "xa_p90",
    "np_goals_p90",
    "npxg_p90",
    "min_pct",
    "ppm",
    "age_bonus",
)
_KNOWN_METRICS = (*_COLUMN_METRICS, "attack_p90", "shot_accuracy")

METRIC_VALUE = f"""
CASE metric WHEN 'attack_p90' THEN goals_p90 + assists_p90 WHEN 'shot_accuracy' THEN coalesce(shot_accuracy, 0.35e0)
            {" ".join(f"WHEN '{metric}' THEN {metric}" for metric in _COLUMN_METRICS)} END"""


def term_points(null_as_cap: bool = False) -> str:
    """Return the SQL expression that computes a scorecard term's points from ``metric_value``."""
    capped_value = (
        "least(metric_value, cap)"
        if null_as_cap
        else "if(metric_value > cap, cap, metric_value)"
    )
    return f"""
    CASE WHEN cap = 0 OR metric NOT IN {_KNOWN_METRICS} THEN NULL
         WHEN metric = 'age_bonus' THEN metric_value * weight * 10 / 2
         WHEN cap IS NULL THEN metric_value * 10 * weight
         ELSE {capped_value} / cap * 10 * weight END"""


ORDERED_TOTAL = (
    "list_reduce(list(points ORDER BY term_id), lambda total, term: total + term)"
)
CURRENT_TERMS = "FROM scorecards WHERE scorecard = 'current'"
TUNED_TERMS = f"{CURRENT_TERMS} AND cap IS NOT NULL AND metric NOT IN ('min_pct', 'ppm', 'age_bonus')"


def _scores(terms_query: str = CURRENT_TERMS, warehouse: bool = False) -> str:
    null_minutes_defaults = (
        "REPLACE (coalesce(reliability, 1) AS reliability,"
        " coalesce(club_factor, club_coef + (1 - club_coef) * 0.5e0 * 0.5e0) AS club_factor)"
    )
    return f"""
    WITH young AS (
        SELECT * {null_minutes_defaults if warehouse else ""} FROM ({PLAYER_METRICS}) JOIN ({SCORE_FACTORS}) USING (stat_id)
    ), earned AS (
        SELECT stat_id, term_id, {METRIC_VALUE} AS metric_value, {term_points(warehouse)} AS points
        FROM young JOIN ({terms_query}) USING (role_code)
        WHERE coalesce(minutes >= CASE position WHEN 'FW' THEN 300 WHEN 'MF' THEN 400 ELSE 500 END, {warehouse})
    ), totals AS (
        SELECT stat_id, {rounded(ORDERED_TOTAL, 1)} AS raw_score FROM earned GROUP BY stat_id
    )
    SELECT young.* EXCLUDE (team_id, mf_type, role_code, club_factor), mf_type, role_code, raw_score,
           {rounded("raw_score * reliability * club_factor", 1)} AS score
    FROM young LEFT JOIN totals USING (stat_id)"""


PLAYER_SCORES = _scores()
SCORE_MART = _scores(warehouse=True)

SCORED = f"""
SELECT *, row_number() OVER (ORDER BY score DESC, stat_id) AS overall_rank
FROM ({PLAYER_SCORES}) JOIN (SELECT stat_id, club_factor FROM ({SCORE_FACTORS})) USING (stat_id)
WHERE score IS NOT NULL"""

MART_TESTS = f"""
WITH mart AS ({SCORE_MART}), counts AS (
    SELECT count(*) AS checked,
           (SELECT count(player_id) FROM (SELECT player_id FROM mart GROUP BY 1 HAVING count(*) > 1))
               AS player_id_unique,
           count(*) - count(player_id) AS player_id_not_null,
           count(*) - count(player_name) AS player_name_not_null,
           count(*) FILTER (score < 0 OR score > 10) AS score_range,
           count(*) FILTER (position NOT IN ('FW', 'MF', 'DF')) AS position_accepted
    FROM mart
)
SELECT test, checked, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked)) INTO NAME test VALUE violations)"""


def _position_rank_query(scores_query: str, prefix: str) -> str:
    return f"""
    SELECT stat_id, score AS {prefix}_score,
           if(score IS NULL, NULL,
              row_number() OVER (PARTITION BY position ORDER BY score DESC NULLS LAST, stat_id)) AS {prefix}_rank
    FROM ({scores_query})"""


SCORE_DRIFT = f"""
SELECT stat_id, player_name, position, view_score, mart_score, view_rank, mart_rank,
       if(view_score IS DISTINCT FROM mart_score, 'score', 'displaced') AS cause
FROM ({PLAYER_METRICS})
JOIN ({_position_rank_query(PLAYER_SCORES, "view")}) USING (stat_id)
JOIN ({_position_rank_query(SCORE_MART, "mart")}) USING (stat_id)
WHERE view_score IS DISTINCT FROM mart_score OR view_rank IS DISTINCT FROM mart_rank"""

SCORE_CONTRIBUTIONS = f"""
SELECT stat_id, term_id, role_code, metric, {METRIC_VALUE} AS metric_value, {term_points()} AS points,
       10 * weight AS max_points, coalesce(metric_value > cap, false) AS capped
FROM ({SCORED}) JOIN ({CURRENT_TERMS}) USING (role_code)"""

CALIBRATE_CAPS = f"""
SELECT term_id, role_code, metric, cap, count(metric_value) AS value_count,
       min(metric_value) AS lowest, max(metric_value) AS highest, quantile_cont(metric_value, 0.95) AS p95,
       count(*) FILTER (metric_value >= cap) AS at_cap
FROM ({TUNED_TERMS}) LEFT JOIN (SELECT term_id, metric_value FROM ({SCORE_CONTRIBUTIONS})) USING (term_id)
GROUP BY ALL"""

RANK_SHIFT_COEFFICIENTS = f"""
SELECT *, row_number() OVER (PARTITION BY variant ORDER BY variant_score DESC, stat_id) AS variant_rank,
       overall_rank - variant_rank AS places_gained
FROM (
    SELECT stat_id, unnest(['no_reliability', 'no_club']) AS variant, age, score, overall_rank,
           unnest([{rounded("raw_score * club_factor", 1)}, {rounded("raw_score * reliability", 1)}]) AS variant_score
    FROM ({SCORED})
)"""

_RECALIBRATED_TERMS = f"""
SELECT term_id, role_code, metric, if(new_cap > 0, new_cap, cap) AS cap, weight
FROM ({CURRENT_TERMS})
LEFT JOIN (SELECT term_id, {rounded(rounded("p95", 6), 1)} AS new_cap FROM ({CALIBRATE_CAPS})) USING (term_id)"""

RANK_SHIFT_RECALIBRATED = f"""
SELECT stat_id, role_code, score, overall_rank, new_score,
       row_number() OVER (ORDER BY new_score DESC, stat_id) AS new_rank, overall_rank - new_rank AS places_gained
FROM ({SCORED}) JOIN (SELECT stat_id, score AS new_score FROM ({_scores(_RECALIBRATED_TERMS)})) USING (stat_id)"""

RELIABILITY_BY_AGE = f"""
WITH flat AS (
    SELECT *, least(1, 0.5e0 + minutes / 3000) AS flat_reliability,
           {rounded("raw_score * flat_reliability * club_factor", 1)} AS flat_score
    FROM ({SCORED})
)
SELECT age, count(*) AS scored_rows, avg(reliability) AS mean_reliability,
       avg(flat_reliability) AS mean_flat_reliability,
       avg(gained) AS mean_places_gained, max(gained) AS most_places_gained
FROM (SELECT *, row_number() OVER (ORDER BY flat_score DESC, stat_id) - overall_rank AS gained FROM flat)
GROUP BY age"""

ROLE_BALANCE = f"""
SELECT term_id, role_code, metric, max_points, count(*) AS scored_rows, avg(points) AS mean_points,
       mean_points / nullif(max_points, 0) AS earned_share,
       sum(avg(points)) OVER (PARTITION BY role_code) AS role_points
FROM ({SCORE_CONTRIBUTIONS}) GROUP BY term_id, role_code, metric, max_points"""
