"""Plain SQL equivalents of the exact-name linking jobs; see ``shared_sql``."""

from touchline.plans.ingest_sql import PROVIDER_SNAPSHOT
from touchline.plans.shared_sql import folded, known

_MEASURES = ("xg", "xa", "npxg", "np_goals", "xg_buildup")

ENRICHED_FACTS = f"""
WITH links AS (
    SELECT * FROM (SELECT *, {folded("player")} AS name FROM ({PROVIDER_SNAPSHOT}))
    JOIN (SELECT {folded("player_name")} AS name, min(player_id) AS player_id FROM dim_player GROUP BY 1) USING (name)
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY row_id DESC) = 1
)
SELECT f.* REPLACE ({", ".join(f"if(row_id IS NULL, f.{m}, links.{m}) AS {m}" for m in _MEASURES)}),
       row_id AS source_row_id
FROM fact_stats f LEFT JOIN links USING (player_id)"""

ENRICH_EXACT_NAMES = f"SELECT stat_id, player_id, {', '.join(_MEASURES)}, source_row_id FROM ({ENRICHED_FACTS})"

ENRICH_OVERRIDES = f"""
WITH offered AS ({PROVIDER_SNAPSHOT}), pairs AS (
    SELECT player_name, other_name,
           (SELECT min(player_id) FROM dim_player p WHERE p.player_name = r.player_name) AS player_id,
           (SELECT min(row_id) FROM offered WHERE player = other_name) AS source_row_id
    FROM name_rules r WHERE rule_kind = 'override'
    QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY rule_id DESC) = 1
)
SELECT player_name, other_name,
       CASE WHEN source_row_id IS NULL THEN 'missing_in_provider'
            WHEN player_id IS NULL THEN 'missing_in_players'
            ELSE 'applied' END AS status,
       player_id, source_row_id,
       (SELECT count(*) FROM fact_stats f WHERE f.player_id = pairs.player_id AND row_id IS NOT NULL) AS facts_updated,
       {", ".join(_MEASURES)}
FROM pairs LEFT JOIN offered ON row_id = source_row_id AND player_id IS NOT NULL"""

HOMONYM_COLLISIONS = f"""
SELECT *, (SELECT count(*) FROM ({PROVIDER_SNAPSHOT}) WHERE {folded("player")} = folded) AS provider_rows
FROM (
    SELECT {folded("player_name")} AS folded, count(*) AS players, count(DISTINCT birth_year) AS birth_years,
           count(DISTINCT team_id) AS teams, min(player_id) AS first_player_id
    FROM dim_player WHERE player_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1
)"""

CLUB_LINK_COVERAGE = f"""
WITH regulars AS (
    SELECT team_id, stat_id, {known("stored.xg")} AS xg_before, {known("enriched.xg")} AS xg_after, source_row_id
    FROM fact_stats stored JOIN dim_player USING (player_id) JOIN ({ENRICHED_FACTS}) enriched USING (stat_id)
    WHERE stored.minutes >= 200
)
SELECT team_id, team_name, count(stat_id) AS regular_rows, count(xg_before) AS with_xg_before,
       count(xg_after) AS with_xg_after, count(source_row_id) AS refreshed_rows,
       with_xg_after / nullif(regular_rows, 0) AS coverage, coalesce(coverage < 0.95e0, false) AS below_target
FROM dim_team LEFT JOIN regulars USING (team_id) GROUP BY team_id, team_name"""
