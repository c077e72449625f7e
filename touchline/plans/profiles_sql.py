"""Plain SQL equivalents of the player search list, missing photo report and photo audit; see ``shared_sql``."""

from touchline.plans.scores_sql import PLAYER_METRICS
from touchline.plans.shared_sql import age, folded

SEARCHED_PLAYERS = f"""
SELECT player_id, player_name, team_name FROM dim_player JOIN dim_team USING (team_id)
WHERE player_name IS NOT NULL AND {age("age")} <= 20"""

MISSING_PHOTOS = f"""
SELECT DISTINCT player_name, team_name, replace(player_name, ' ', '_') || '.png' AS file_name
FROM ({PLAYER_METRICS})
WHERE age <= 20 AND minutes >= 200 AND player_name IS NOT NULL
      AND replace(player_name, ' ', '_') || '.png' NOT IN (SELECT file_name FROM photo_files)"""

_LOOSE_NAME = (
    f"replace({folded("regexp_replace(file_name, '[.][^.]*$', '')")}, ' ', '_')"
)

AUDIT_PHOTO_FILES = f"""
WITH files AS (
    SELECT file_name, size_bytes, {_LOOSE_NAME} AS loose_name FROM photo_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, size_bytes DESC) = 1
), wanted AS (
    SELECT file_name AS expected_name, {_LOOSE_NAME} AS loose_name,
           file_name IN (SELECT file_name FROM files WHERE size_bytes IS DISTINCT FROM 0) AS has_photo
    FROM (SELECT replace(player_name, ' ', '_') || '.png' AS file_name FROM dim_player)
)
SELECT file_name, size_bytes,
       CASE WHEN size_bytes = 0 THEN 'empty' WHEN file_name = expected_name THEN 'in_use'
            WHEN NOT has_photo THEN 'misnamed' WHEN has_photo THEN 'spare' ELSE 'unclaimed' END AS status,
       expected_name
FROM files LEFT JOIN wanted USING (loose_name)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY file_name <> expected_name, has_photo, expected_name) = 1"""
