"""Plain SQL equivalents of the ingestion jobs; see ``shared_sql``."""

from touchline.plans import scores_sql
from touchline.plans.shared_sql import age, known, override_tables, position

_EXPORT_LEAGUES = (
    "('fr Ligue 1', 'eng Premier League', 'es La Liga', 'it Serie A', 'de Bundesliga')"
)
_PROVIDER_LEAGUES = "('FRA-Ligue 1', 'ENG-Premier League', 'ESP-La Liga', 'ITA-Serie A', 'GER-Bundesliga')"


def _parse_double(expr: str) -> str:
    return f"if(isfinite(TRY_CAST({expr} AS DOUBLE)) AND NOT contains({expr}, '_'), TRY_CAST({expr} AS DOUBLE), NULL)"


def _parse_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"TRY_CAST(trunc({_parse_double(expr)}) AS {sql_type})"


def _parse_count(expr: str) -> str:
    return f"coalesce({_parse_integer(expr)}, 0)"


CLEAN_SEASON_ROWS = rf"""
SELECT line_no, player AS player_name, nullif(upper(regexp_extract(nation, '(\S+)\s*$', 1)), '') AS nation,
       {position("pos")} AS position, nullif(squad, '') AS team_name, comp AS competition, {age("age")} AS age,
       coalesce({_parse_integer("born", "INTEGER")}, 0) AS birth_year,
       {_parse_count("mp")} AS matches_played, {_parse_count("mins")} AS minutes, coalesce({_parse_double("n90s")}, 0) AS nineties,
       {_parse_count("gls")} AS goals, {_parse_count("ast")} AS assists,
       {_parse_count("sh")} AS shots, {_parse_count("sot")} AS shots_on_target,
       {_parse_count("intc")} AS interceptions, {_parse_count("tklw")} AS tackles_won,
       {_parse_count("crdy")} AS yellow_cards, {_parse_count("crdr")} AS red_cards,
       {_parse_integer("fls")} AS fouls_committed, {_parse_integer("fld")} AS fouls_drawn, {_parse_integer("crs")} AS crosses,
       {_parse_double("mn_mp")} AS min_per_match, {_parse_double("plus_minus")} AS plus_minus,
       {_parse_double("ppm")} AS points_per_match
FROM season_export
WHERE player NOT IN ('', 'Player') AND coalesce(squad, '') NOT IN ('2TM', '3TM') AND comp IN {_EXPORT_LEAGUES}"""

SEASON_LOAD_REPORT = f"""
SELECT nullif(comp, '') AS comp,
       CASE WHEN coalesce(player, '') = '' THEN 'no_name'
            WHEN player = 'Player' THEN 'header'
            WHEN squad IN ('2TM', '3TM') THEN 'multi_club_total'
            WHEN coalesce(comp, '') NOT IN {_EXPORT_LEAGUES} THEN 'other_league'
            ELSE 'kept' END AS outcome,
       count(*) AS line_count, count(*) FILTER ({age("age")} <= 20) AS young_lines, min(line_no) AS first_line_no
FROM season_export GROUP BY 1, 2"""

_NEW_TEAMS = f"""
SELECT row_number() OVER (ORDER BY min(line_no)) AS team_id, team_name, competition
FROM ({CLEAN_SEASON_ROWS}) GROUP BY team_name, competition"""

_NEW_PLAYERS = f"""
SELECT row_number() OVER (ORDER BY line_no) AS player_id,
       player_name, nation, position, birth_year, age::VARCHAR AS age,
       (SELECT min(team_id) FROM ({_NEW_TEAMS}) t WHERE t.team_name IS NOT DISTINCT FROM line.team_name) AS team_id
FROM (
    FROM ({CLEAN_SEASON_ROWS}) QUALIFY row_number() OVER (PARTITION BY player_name, birth_year ORDER BY line_no) = 1
) line"""

_NEW_FACTS = f"""
SELECT row_number() OVER (ORDER BY line_no) AS stat_id, player_id,
       line.* EXCLUDE (player_name, birth_year, nation, position, team_name, competition, age),
       NULL::DOUBLE AS xg, NULL::DOUBLE AS xa, NULL::DOUBLE AS npxg, NULL::DOUBLE AS np_goals
FROM ({CLEAN_SEASON_ROWS}) line JOIN ({_NEW_PLAYERS}) USING (player_name, birth_year)"""

_NEW_STAR = {
    "dim_team": _NEW_TEAMS,
    "dim_player": _NEW_PLAYERS,
    "fact_stats": _NEW_FACTS,
}

LOAD_SEASON_STAR = override_tables(
    """
    SELECT stat_id, line_no, player_id, player_name, birth_year, nation, position, age::INTEGER AS age,
           team_id, team_name, competition, minutes, goals
    FROM fact_stats JOIN dim_player USING (player_id) JOIN dim_team USING (team_id)""",
    **_NEW_STAR,
)

REBUILD_SEASON_SCORES = override_tables(
    f"""
    SELECT stat_id, player_id, player_name, age, position, role_code, team_name, club_coef, raw_score, score,
           row_number() OVER (PARTITION BY position ORDER BY score DESC, stat_id) AS position_rank
    FROM ({scores_sql.PLAYER_SCORES}) WHERE score IS NOT NULL""",
    **_NEW_STAR,
)

ROLL_OVER_SEASON = f"""
WITH stored AS (
    SELECT player_id, player_name, birth_year, position_detail, market_value, team_name,
           (SELECT count(*) FROM fact_stats f WHERE f.player_id = p.player_id) AS facts,
           player_id = min(player_id) OVER (PARTITION BY player_name, birth_year) AS is_first
    FROM dim_player p LEFT JOIN dim_team USING (team_id)
), loaded AS (
    SELECT player_id, player_name, birth_year, team_name, position, age, count(*) AS facts, true AS is_first
    FROM ({LOAD_SEASON_STAR}) GROUP BY ALL
), highest AS (
    SELECT coalesce(max(player_id), 0) FROM (SELECT player_id FROM dim_player UNION SELECT player_id FROM fact_stats)
)
SELECT coalesce(s.player_id, (FROM highest) + row_number() OVER (PARTITION BY s.player_id ORDER BY n.player_id))
           AS player_id,
       player_name, birth_year, position_detail, market_value,
       CASE WHEN s.player_id IS NULL THEN 'arrived' WHEN n.player_id IS NULL THEN 'left'
            WHEN s.team_name IS NOT DISTINCT FROM n.team_name THEN 'stayed' ELSE 'moved' END AS status,
       s.team_name AS old_team, n.team_name AS new_team, position AS new_position, age AS new_age,
       coalesce(s.facts, 0) AS old_facts, coalesce(n.facts, 0) AS new_facts
FROM stored s FULL JOIN loaded n USING (player_name, birth_year, is_first)"""

CLUB_COEFFICIENTS = scores_sql.CLUB_COEFFICIENTS

MOST_DISCOUNTED_CLUBS = (
    f"FROM ({CLUB_COEFFICIENTS}) ORDER BY club_coef, team_id LIMIT 5"
)

TEAMS_WITHOUT_POINTS = """
SELECT team_name, count(player_id) AS players
FROM dim_team LEFT JOIN dim_player USING (team_id)
WHERE team_name IS NOT NULL AND team_name NOT IN (SELECT team_name FROM team_points)
GROUP BY team_name"""

MERGE_PRIOR_SEASON = f"""
WITH latest AS (
    SELECT *, [league, team, player] AS who FROM stat_families WHERE season = '2425' AND league IN {_PROVIDER_LEAGUES}
    QUALIFY row_number() OVER (PARTITION BY stat_type, league, team, player ORDER BY row_id DESC) = 1
)
SELECT s.row_id, s.league AS competition, s.team AS team_name, s.player AS player_name, s.pos AS position, s.age,
       s.playing_time.mp AS matches_played, s.playing_time.mins AS minutes, s.playing_time.n90s AS nineties,
       s.performance.gls AS goals, s.performance.ast AS assists,
       s.performance.crdy AS yellow_cards, s.performance.crdr AS red_cards,
       m.performance.intc AS interceptions, m.performance.tklw AS tackles_won,
       m.performance.fls AS fouls_committed, m.performance.fld AS fouls_drawn, m.performance.crs AS crosses,
       h.standard.sh AS shots, h.standard.sot AS shots_on_target
FROM latest s
LEFT JOIN latest m ON m.who = s.who AND m.stat_type = 'misc'
LEFT JOIN latest h ON h.who = s.who AND h.stat_type = 'shooting'
WHERE s.stat_type = 'standard'"""

PROVIDER_SNAPSHOT = f"""
SELECT row_id, league, team, player, position, minutes, goals, {known("xg")} AS xg, {known("xa")} AS xa,
       coalesce({known("npxg")}, {known("np_xg")}) AS npxg,
       coalesce({known("np_goals")}, {known("npg")}) AS np_goals,
       coalesce({known("xg_buildup")}, {known("xgbuildup")}) AS xg_buildup
FROM xg_feed WHERE season = '2526' AND league IN {_PROVIDER_LEAGUES}
QUALIFY row_number() OVER (PARTITION BY league, team, player ORDER BY fetched_at DESC, row_id DESC) = 1"""
