"""Plain SQL equivalents of the CSV export jobs; see ``shared_sql``."""

from touchline.plans.ingest_sql import PROVIDER_SNAPSHOT
from touchline.plans.scores_sql import PLAYER_SCORES
from touchline.plans.shared_sql import known

EXPORT_BI_TABLE = f"SELECT * FROM ({PLAYER_SCORES}) WHERE minutes >= 200"

EXPORT_ROSTER = """
SELECT player_id, stat_id, player_name, team_name, competition, age, position, minutes, xg
FROM dim_player JOIN dim_team USING (team_id) LEFT JOIN fact_stats USING (player_id)"""

EXPORT_UNMATCHED_WORKLIST = f"""
SELECT stat_id, player_id, player_name, team_name, competition, age, position, '' AS provider_match
FROM ({EXPORT_ROSTER}) WHERE minutes >= 200 AND {known("xg")} IS NULL"""

EXPORT_PROVIDER_ROSTER = f"""
SELECT row_number() OVER (ORDER BY player NULLS LAST, row_id) AS line_no,
       row_id, player, team, league, position, minutes, goals, xg
FROM ({PROVIDER_SNAPSHOT})"""
