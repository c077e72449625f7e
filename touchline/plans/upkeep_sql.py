"""Reference SQL for the store maintenance jobs; see ``shared_sql``."""


def _copy_report_query(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, 'copied' AS status, count(*) AS source_rows, count(*) AS target_rows,
           (SELECT count(*)::INTEGER FROM (DESCRIBE {table})) AS column_count
    FROM {table}"""


COPY_STORE_TABLES = f"""
{" UNION ALL ".join(map(_copy_report_query, ("dim_team", "dim_player", "team_points", "fact_stats")))}
UNION ALL SELECT 'club_coefficients', 'absent', NULL, NULL, NULL"""

BUCKET_SEASON = """
SELECT stat_id, player_id, player_name, team_name, minutes
FROM fact_stats JOIN dim_player USING (player_id) JOIN dim_team USING (team_id)"""
