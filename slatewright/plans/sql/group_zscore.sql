SELECT league_id, player_name, game_date, team, opp, tenths / 10 AS fp, mean_fp, std_fp,
       (tenths / 10 - mean_fp) / nullif(std_fp, 0) AS perf
FROM {{scored_lines}} JOIN {{player_baselines}} USING (league_id, player_name)
