SELECT league_id, name_key, first(team ORDER BY game_date DESC, team DESC) AS team,
       max(game_date) AS last_date,
       max(max(game_date)) OVER (PARTITION BY league_id) - max(game_date) <= 27 AS active
FROM {{keyed_lines}}
GROUP BY league_id, name_key
