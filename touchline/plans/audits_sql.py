"""Plain SQL equivalents of the data quality and profiling jobs; see ``shared_sql``."""

from touchline.plans.scores_sql import (
    CALIBRATE_CAPS,
    CLUB_COEFFICIENTS,
    PLAYER_METRICS,
    PLAYER_SCORES,
    SCORED,
)
from touchline.plans.shared_sql import age, known, rounded

_CHECKED_ROWS = f"""
facts AS (SELECT stat_id AS id, *, shots_on_target / nullif(shots, 0) AS accuracy FROM fact_stats),
fact_players AS (SELECT player_id AS id, count(*) AS n FROM fact_stats WHERE player_id IS NOT NULL GROUP BY 1),
players AS (SELECT player_id AS id, * FROM dim_player),
coefficients AS (SELECT team_id AS id, * FROM ({CLUB_COEFFICIENTS})),
scored AS (SELECT stat_id AS id, * FROM ({SCORED}))"""

_ROW_RULES = (
    (
        "fact_orphan",
        "facts",
        "NOT EXISTS (FROM dim_player p WHERE p.player_id = facts.player_id)",
    ),
    ("on_target_above_shots", "facts", "shots_on_target > shots"),
    ("accuracy_range", "facts", "shots >= 5 AND (accuracy < 0 OR accuracy > 1)"),
    ("nineties_mismatch", "facts", f"abs({known('nineties')} - minutes / 90) > 0.05e0"),
    ("npxg_above_xg", "facts", f"{known('npxg')} > {known('xg')} + 0.01e0"),
    ("match_volume", "facts", "minutes < 0 OR matches_played > 38"),
    ("repeated_player", "fact_players", "n > 1"),
    (
        "player_orphan",
        "players",
        "NOT EXISTS (FROM dim_team t WHERE t.team_id = players.team_id)",
    ),
    ("position_value", "players", "position NOT IN ('FW', 'MF', 'DF', 'GK')"),
    ("age_format", "players", "age LIKE '%-%'"),
    ("age_range", "players", f"{age('age')} < 14 OR {age('age')} > 45"),
    ("coef_range", "coefficients", "club_coef < 0.70e0 OR club_coef > 1.15e0"),
    ("raw_range", "scored", "raw_score < 0 OR raw_score > 10"),
    ("score_band", "scored", "score < 0 OR score > raw_score * 1.15e0 + 0.05e0"),
    ("factor_side", "scored", "sign(club_coef - 1) * sign(club_factor - 1) < 0"),
)

QUALITY_VIOLATIONS = f"WITH {_CHECKED_ROWS} " + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, id AS row_ref FROM {table} WHERE {predicate}"
    for rule, table, predicate in _ROW_RULES
)

SCORECARD_CHECKS = f"""
SELECT 'weights_total' AS rule, min(term_id) AS term_id, scorecard, role_code, NULL::VARCHAR AS metric,
       {rounded("sum(weight)", 4)} AS observed, observed BETWEEN 0.999e0 AND 1.001e0 AS passed
FROM scorecards GROUP BY scorecard, role_code
UNION ALL
SELECT 'caps_reachable', term_id, 'current', role_code, metric, highest,
       highest IS NULL OR highest = 0 OR cap <= highest * 1.3e0
FROM ({CALIBRATE_CAPS})"""

_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{rule}', count(*), (SELECT count(*) FROM {table} WHERE {predicate}) FROM {table} every_row"
    for rule, table, predicate in _ROW_RULES
)

QUALITY_GATE = f"""
WITH {_CHECKED_ROWS}, checks AS (FROM ({SCORECARD_CHECKS}) WHERE scorecard = 'current'),
counts (rule, checked, violations) AS (
    {_ROW_COUNTS}
    UNION ALL SELECT 'weights_total', count(*), count(*) FILTER (NOT passed) FROM checks WHERE rule = 'weights_total'
    UNION ALL SELECT 'caps_reachable', count(*), count(*) FILTER (NOT passed) FROM checks WHERE rule = 'caps_reachable'
    UNION ALL SELECT 'accuracy_spread', count(accuracy), count(*) FILTER (NOT (accuracy > 0 AND accuracy < 1))
              FROM facts WHERE shots >= 5
    UNION ALL SELECT 'xg_coverage', count(*), count(*) - count({known("xg")}) FROM facts WHERE minutes >= 200
)
SELECT rule, if(rule = 'match_volume', 'warn', 'block') AS severity, checked, violations,
       if(rule IN ('accuracy_spread', 'xg_coverage'), (checked - violations) / nullif(checked, 0), NULL) AS observed,
       coalesce(CASE rule WHEN 'accuracy_spread' THEN observed > 0.8e0
                          WHEN 'xg_coverage' THEN observed >= 0.95e0
                          ELSE violations = 0 END, false) AS passed
FROM counts"""


def _completeness_query(name: str, table: str) -> str:
    is_nan = "typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'"
    return f"""
    SELECT '{name}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS total_rows, filled_rows
    FROM (UNPIVOT (SELECT count(if({is_nan}, NULL, COLUMNS(*))) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)"""


CATALOG_INVENTORY = f"""
WITH scores AS ({PLAYER_SCORES}), inventory AS (
    {" UNION ALL ".join(_completeness_query(table, table) for table in ("dim_team", "dim_player", "fact_stats"))}
    UNION ALL {_completeness_query("player_scores", "scores")}
)
SELECT *, column_name IN (SELECT column_name FROM inventory WHERE table_name = 'player_scores') AS in_score_view
FROM inventory"""

ROLE_FREQUENCIES = """
SELECT position, position_detail, count(*) AS players,
       row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, position_detail NULLS LAST)::INTEGER
           AS frequency_rank
FROM dim_player GROUP BY position, position_detail"""

POPULATION_SUMMARY = f"""
SELECT competition, count(*) AS fact_rows, count(DISTINCT player_id) AS players,
       count(*) FILTER (age <= 20) AS young_rows, count({known("xg")}) AS enriched_rows, count(score) AS scored_rows,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score
FROM ({PLAYER_METRICS})
JOIN (SELECT stat_id, xg FROM fact_stats) USING (stat_id)
LEFT JOIN (SELECT stat_id, score FROM ({PLAYER_SCORES})) USING (stat_id)
GROUP BY competition"""

LOOKUP_PLAYERS = """
WITH fields AS (
    FROM (SELECT stat_id, player_id, COLUMNS(* EXCLUDE (stat_id, player_id))::DOUBLE FROM fact_stats)
    UNPIVOT INCLUDE NULLS (field_value FOR field IN (COLUMNS(* EXCLUDE (stat_id, player_id))))
)
SELECT stat_id, field, player_id, player_name, field_value
FROM fields JOIN dim_player USING (player_id) WHERE player_name IN (SELECT query_text FROM scout_requests)"""
