SELECT league_id, as_of, opp AS defense, count(DISTINCT game_date) AS n_games,
       sum(tenths) / 10 / count(DISTINCT game_date) AS fp_allowed
FROM (SELECT *, game_date + unnest(range(16))::INT AS as_of FROM {{scored_lines}})
WHERE game_date >= DATE '2020-12-22'
GROUP BY ALL
