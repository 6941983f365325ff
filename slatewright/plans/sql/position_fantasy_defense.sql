WITH games AS (
    SELECT league_id, pos AS part, game_date, team AS offense, opp AS defense, sum(tenths) / 10 AS x
    FROM {{keyed_lines}} JOIN {{usual_positions}} USING (league_id, name_key)
    WHERE game_date >= DATE '2020-12-22' AND pos IN ('PG', 'SG', 'SF', 'PF', 'C')
    GROUP BY ALL
), counts AS (
    SELECT league_id, part, defense AS team, count(*) AS n_games FROM games GROUP BY ALL
)
SELECT league_id, part AS pos, team AS defense, n_games, drtg
FROM {{adjustment_rounds}} JOIN counts USING (league_id, part, team)
WHERE round_no = 20
