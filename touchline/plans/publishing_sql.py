"""Plain SQL equivalent of the season repair job; see ``shared_sql``."""

from touchline.plans.audits_sql import QUALITY_GATE, QUALITY_VIOLATIONS
from touchline.plans.scores_sql import PLAYER_SCORES
from touchline.plans.shared_sql import age, override_tables, position

_REPAIRED_PLAYERS = f"""
SELECT * REPLACE ({position("position")} AS position, {age("age")}::VARCHAR AS age) FROM dim_player
WHERE player_id NOT IN (SELECT row_ref FROM ({QUALITY_VIOLATIONS}) WHERE rule IN ('player_orphan', 'age_range'))"""

_REPAIRED_FACTS = f"""
FROM fact_stats
WHERE player_id IN (SELECT player_id FROM ({_REPAIRED_PLAYERS})) AND stat_id NOT IN (
    SELECT row_ref FROM ({QUALITY_VIOLATIONS})
    WHERE rule IN ('on_target_above_shots', 'accuracy_range', 'nineties_mismatch', 'npxg_above_xg')
)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY stat_id) = 1"""

REPAIR_AND_PUBLISH = override_tables(
    f"""
    SELECT stat_id, player_id, player_name, position, age, minutes, score,
           (SELECT bool_and(passed) FROM ({QUALITY_GATE}) WHERE severity = 'block') AS published
    FROM ({PLAYER_SCORES}) WHERE minutes >= 200""",
    dim_player=_REPAIRED_PLAYERS,
    fact_stats=_REPAIRED_FACTS,
)
