"""Reference SQL for the showcase jobs; see ``shared_sql``."""

from touchline.plans.scores_sql import SCORED
from touchline.plans.shared_sql import folded, rounded, round_half_even, slug

NAME_KEYS = f"""
SELECT player_id, {folded("player_name")} AS folded, {slug("player_name")} AS slug,
       upper(regexp_extract(player_name, '[^ ]') || regexp_extract(player_name, '[^ ] +([^ ])', 1)) AS initials,
       replace(player_name, ' ', '_') AS file_key, replace(player_name, ' ', '+') AS search_key
FROM dim_player"""

PEER_PERCENTILES = f"""
WITH filled AS (
    SELECT stat_id, role_code, coalesce(shot_accuracy, 0.35e0) AS shot_accuracy,
           coalesce(COLUMNS(['goals_p90', 'assists_p90', 'shots_p90', 'tackles_p90', 'interceptions_p90',
                             'fouls_drawn_p90', 'fouls_committed_p90', 'crosses_p90', 'np_goals_p90', 'npxg_p90',
                             'min_pct', 'ppm']), 0)
    FROM ({SCORED})
), combined AS (
    SELECT *, {rounded("goals_p90 + assists_p90", 2)} AS attack_p90,
           {rounded("tackles_p90 + interceptions_p90", 2)} AS defence_p90
    FROM filled
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY role_code, metric) AS peers,
           rank() OVER (PARTITION BY role_code, metric ORDER BY metric_value)
           + (count(*) OVER (PARTITION BY role_code, metric, metric_value) - 1) / 2 AS average_rank
    FROM (UNPIVOT combined ON COLUMNS(* EXCLUDE (stat_id, role_code)) INTO NAME metric VALUE metric_value)
)
SELECT stat_id, metric, role_code, metric_value, {round_half_even("average_rank / peers * 100", 0)}::INTEGER AS percentile
FROM ranked"""

CARD_ENTRIES = f"""
WITH layouts (role_code, metrics) AS (VALUES
    ('FW', ['np_goals_p90', 'npxg_p90', 'shots_p90', 'shot_accuracy', 'assists_p90', 'min_pct']),
    ('MF_DEF', ['tackles_p90', 'interceptions_p90', 'fouls_drawn_p90', 'fouls_committed_p90', 'ppm', 'min_pct']),
    ('MF_OFF', ['attack_p90', 'shots_p90', 'defence_p90', 'fouls_drawn_p90', 'ppm', 'min_pct']),
    ('DF', ['tackles_p90', 'interceptions_p90', 'crosses_p90', 'fouls_drawn_p90', 'ppm', 'min_pct'])
), captions (metric, label) AS (VALUES
    ('np_goals_p90', 'Buts hors pen./90'), ('npxg_p90', 'npxG/90'), ('shots_p90', 'Tirs/90'),
    ('shot_accuracy', 'Précision tir'), ('assists_p90', 'Passes déc/90'), ('min_pct', 'Min%'),
    ('tackles_p90', 'Tacles/90'), ('interceptions_p90', 'Interceptions/90'), ('fouls_drawn_p90', 'Fautes subies/90'),
    ('fouls_committed_p90', 'Fautes commises/90'), ('ppm', 'PPM équipe'), ('attack_p90', 'Impact Off/90'),
    ('defence_p90', 'Act. Déf/90'), ('crosses_p90', 'Centres/90')
)
SELECT stat_id, list_position(metrics, metric) AS slot, metric, label,
       CASE metric WHEN 'min_pct' THEN printf('%.1f%%', metric_value)
                   WHEN 'shot_accuracy' THEN {round_half_even("metric_value * 100", 0)}::BIGINT || '%'
                   ELSE printf('%.2f', metric_value) END AS display,
       percentile, CASE WHEN percentile < 40 THEN 'low' WHEN percentile < 70 THEN 'middle' ELSE 'high' END AS band
FROM ({PEER_PERCENTILES}) JOIN layouts USING (role_code) JOIN captions USING (metric)
WHERE list_contains(metrics, metric)"""

_DISPLAY_ROWS = f"""
SELECT * REPLACE ({round_half_even("reliability", 2)} AS reliability, {round_half_even("club_coef", 2)} AS club_coef)
FROM ({SCORED})"""

EXPLAIN_SCORES = f"""
SELECT stat_id, player_name, raw_score, reliability, club_coef, club_factor, score,
       CASE WHEN club_coef > 1.02e0 THEN 'bonus' WHEN club_coef < 0.98e0 THEN 'penalty' ELSE 'neutral' END
           AS club_effect,
       if(club_effect = 'neutral', 0, round(abs(club_coef - 1) * 100))::INTEGER AS club_pct,
       if(reliability >= 0.99e0, 0, round((1 - reliability) * 100))::INTEGER AS discount_pct
FROM ({_DISPLAY_ROWS})"""

LOOKUP_CARD_SLUGS = f"""
SELECT stat_id, player_name, slug, arg_min(stat_id, overall_rank) OVER (PARTITION BY slug) AS opens_stat_id,
       count(*) OVER (PARTITION BY slug) AS cards_with_slug, opens_stat_id = stat_id AS reachable
FROM (SELECT *, {slug("player_name")} AS slug FROM ({SCORED}) WHERE player_name IS NOT NULL)"""

EXPORT_PLAYER_CARDS = f"""
SELECT overall_rank AS rank, player_name AS name, age, position AS pos, team_name AS team,
       CASE WHEN competition IN ('fr Ligue 1', 'FRA-Ligue 1') THEN 'Ligue 1'
            WHEN competition IN ('eng Premier League', 'ENG-Premier League') THEN 'Premier League'
            WHEN competition IN ('es La Liga', 'ESP-La Liga') THEN 'La Liga'
            WHEN competition IN ('it Serie A', 'ITA-Serie A') THEN 'Serie A'
            WHEN competition IN ('de Bundesliga', 'GER-Bundesliga') THEN 'Bundesliga'
            ELSE competition END AS league,
       score, 'data/photos/' || file_name AS photo, raw_score, reliability, club_coef, age_bonus, stats
FROM ({_DISPLAY_ROWS})
JOIN (
    SELECT stat_id, list(struct_pack(l := label, v := display, p := percentile) ORDER BY slot) AS stats
    FROM ({CARD_ENTRIES}) GROUP BY stat_id
) USING (stat_id)
LEFT JOIN (SELECT DISTINCT file_name FROM photo_files) ON file_name = replace(player_name, ' ', '_') || '.png'"""

EXPORT_CARD_ARRAYS = EXPORT_PLAYER_CARDS

BROWSE_CARDS = f"""
WITH cards AS MATERIALIZED ({EXPORT_PLAYER_CARDS}), members AS (
    SELECT 'ALL' AS facet, * FROM cards
    UNION ALL SELECT pos, * FROM cards
    UNION ALL SELECT 'U19', * FROM cards WHERE age <= 19
)
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY rank)::INTEGER AS place, if(place <= 6, 1, 2) AS page_no,
       rank, name, pos, age, score, photo, count(*) OVER (PARTITION BY facet) AS facet_total
FROM members QUALIFY place <= 12"""
