"""Reference SQL for the maintained tables after all files are processed; see ``touchline.plans.shared_sql``."""

from touchline.plans.enrichment_sql import ENRICH_EXACT_NAMES, ENRICHED_FACTS
from touchline.plans.ingest_sql import CLEAN_SEASON_ROWS
from touchline.plans.scores_sql import SCORED
from touchline.plans.shared_sql import override_tables

STREAM_ENRICHMENT = ENRICH_EXACT_NAMES

STREAM_LEADERBOARD = override_tables(
    f"""
    SELECT position, row_number() OVER (PARTITION BY position ORDER BY overall_rank)::INTEGER AS position_rank,
           stat_id, player_name, team_name, npxg_p90, score
    FROM ({SCORED}) QUALIFY position_rank <= 10""",
    fact_stats=ENRICHED_FACTS,
)

STREAM_SEASON_PLAYERS = f"""
SELECT player_name, birth_year, line_no AS first_line_no, nation, position, age, team_name,
       count(*) OVER player AS line_count, (sum(minutes) OVER player)::BIGINT AS total_minutes
FROM ({CLEAN_SEASON_ROWS})
WINDOW player AS (PARTITION BY player_name, birth_year)
QUALIFY line_no = min(line_no) OVER player"""

STREAM_FETCH_HEALTH = """
SELECT fetched_at::DATE AS fetch_day, page_kind, count(*) AS fetches,
       count(*) FILTER (http_status IS DISTINCT FROM 200 OR html IS NULL) AS failed,
       count(*) FILTER (http_status = 429) AS rate_limited, count(*) FILTER (http_status IS NULL) AS timeouts
FROM site_pages GROUP BY ALL"""
