-- The best young players at each position. :places is the length of each list.
SELECT *
FROM (
    SELECT position,
           row_number() OVER (PARTITION BY position ORDER BY score DESC, stat_id) AS position_rank,
           stat_id, player_name, age, mf_type, team_name, competition, minutes, score
    FROM player_scores
    WHERE score IS NOT NULL
)
WHERE position_rank <= :places
ORDER BY position, position_rank
