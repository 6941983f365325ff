SELECT slate_id, player_id, fp, count(tenths) AS n_games, avg(tenths) / 10 AS mean_fp,
       if(n_games = 1, 1, stddev_samp(tenths) / 10) AS std_fp,
       (fp - mean_fp) / nullif(std_fp, 0) AS z
FROM {{keyed_projections}} p
LEFT JOIN {{keyed_lines}} l ON l.league_id = p.league_id AND l.name_key = p.name_key
                           AND p.game_date - l.game_date BETWEEN 1 AND 28
GROUP BY slate_id, player_id, fp
