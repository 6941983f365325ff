WITH games AS (
    SELECT g.league_id, g.game_date, part, offense, defense, sum(tenths) / 10 AS x
    FROM {{known_results}} g
    JOIN {{scored_lines}} l ON l.league_id = g.league_id AND l.game_date = g.game_date
                           AND l.team = offense
    WHERE epoch_us(loaded_at) < epoch_us(part + INTERVAL 36 HOUR)
    GROUP BY ALL
)
SELECT league_id, part + 1 AS game_date, team AS opp, drtg AS dscore
FROM {{adjustment_rounds}}
WHERE round_no = 20
