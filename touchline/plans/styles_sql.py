"""Reference SQL for the playing style jobs that do not require PCA; see ``shared_sql``."""

from touchline.plans.scores_sql import PLAYER_METRICS

_FEATURES = (
    "goals_p90",
    "assists_p90",
    "shots_p90",
    "tackles_p90",
    "interceptions_p90",
    "fouls_drawn_p90",
    "min_pct",
    "ppm",
)
_METRICS = [*_FEATURES, "xg_p90", "xa_p90", "npxg_p90", "np_goals_p90"]

_REGULARS = f"FROM ({PLAYER_METRICS}) WHERE minutes >= 200 AND position <> 'GK'"
STYLE_POPULATION = f"{_REGULARS} AND {' + '.join(_FEATURES)} IS NOT NULL"


def _z_score(feature: str) -> str:
    z_score = f"({feature} - avg({feature}) OVER ()) / nullif(stddev_pop({feature}) OVER (), 0)"
    return f"coalesce({z_score}, 0) AS z_{feature.removesuffix('_p90')}"


STYLE_FEATURES = (
    f"SELECT stat_id, {', '.join(map(_z_score, _FEATURES))} {STYLE_POPULATION}"
)

METRIC_CORRELATIONS = f"""
WITH names AS (SELECT unnest({_METRICS}) AS metric), readings AS (
    UNPIVOT (SELECT stat_id, {", ".join(_METRICS)} {_REGULARS})
    ON COLUMNS(* EXCLUDE (stat_id)) INTO NAME metric VALUE reading
), measured AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS both_known,
           if(min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading),
              corr(a.reading, b.reading), NULL) AS r
    FROM readings a JOIN readings b USING (stat_id) GROUP BY ALL
)
SELECT metric_a, metric_b, coalesce(both_known, 0) AS pair_rows, r AS pearson_r
FROM (SELECT a.metric AS metric_a, b.metric AS metric_b FROM names a JOIN names b ON a.metric < b.metric)
LEFT JOIN measured USING (metric_a, metric_b)"""

RESOLVE_REQUESTS = f"""
WITH found AS (
    SELECT request_id, stat_id, player_name, if(lower(player_name) = lower(query_text), 'exact', 'partial') AS kind
    FROM scout_requests JOIN ({STYLE_POPULATION}) ON contains(lower(player_name), lower(query_text))
    QUALIFY kind = min(kind) OVER (PARTITION BY request_id)
)
SELECT request_id, coalesce(min(kind), 'absent') AS match_kind, count(stat_id) AS hits, hits > 1 AS ambiguous,
       min(found.stat_id) AS stat_id, arg_min(player_name, found.stat_id) AS player_name
FROM scout_requests LEFT JOIN found USING (request_id) GROUP BY request_id"""
