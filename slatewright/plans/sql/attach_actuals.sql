SELECT slate_id, player_id, league_id, game_date, name_key, pos, salary, fp,
       count(tenths) AS n_matches, max(tenths) / 10 AS actual
FROM {{keyed_projections}}
SEMI JOIN box_scores USING (league_id, game_date)
LEFT JOIN {{keyed_lines}} USING (league_id, game_date, name_key)
GROUP BY ALL
