SELECT league_id, name_key, team, min(game_date) AS first_date, max(game_date) AS last_date,
       count(DISTINCT game_date) AS n_days,
       count(*) OVER (PARTITION BY league_id, name_key) AS n_teams
FROM {{keyed_lines}}
GROUP BY league_id, name_key, team
