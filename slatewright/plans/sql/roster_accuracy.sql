WITH played AS (
    SELECT league_id, game_date, name_key, first(team) AS real_team
    FROM {{keyed_lines}} GROUP BY ALL HAVING count(DISTINCT team) = 1
)
SELECT league_id, count(*) AS n_played, count(*) FILTER (player_team = real_team) AS n_right,
       count(*) FILTER (player_team != real_team AND player_team != 'UNK') AS n_wrong,
       count(*) FILTER (player_team != real_team AND player_team = 'UNK') AS n_unknown,
       n_right / n_played AS accuracy
FROM {{player_pool}} JOIN played USING (league_id, game_date, name_key)
GROUP BY league_id
