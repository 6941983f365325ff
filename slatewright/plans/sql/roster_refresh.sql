SELECT league_id, name_key, first(team ORDER BY game_date DESC, team DESC) AS team,
       max(game_date) AS last_date
FROM {{keyed_lines}}
WHERE game_date BETWEEN DATE '2021-01-06' AND DATE '2021-02-02'
GROUP BY ALL
