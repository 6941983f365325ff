-- The players that each slate's lineups are picked from, valued in millionths.
SELECT DISTINCT slate_id AS pool, player_id AS id, pos, salary::BIGINT AS salary,
       round(fp * 1e6)::BIGINT AS worth
FROM projections
WHERE fp IS NOT NULL AND salary >= 0
