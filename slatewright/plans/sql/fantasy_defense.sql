WITH games AS (
    SELECT g.league_id, g.game_date + unnest(range(16))::INT AS part, offense, defense, fp AS x
    FROM {{season_results}} g
    JOIN {{team_day_total}} t ON t.league_id = g.league_id AND t.game_date = g.game_date
                             AND t.team = g.offense
)
SELECT league_id, part AS as_of, team AS defense, drtg
FROM {{adjustment_rounds}}
WHERE round_no = 20 AND drtg IS NOT NULL
