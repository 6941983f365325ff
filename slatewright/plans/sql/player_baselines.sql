-- Each player's mean and sample deviation of FP; the deviation of a single game is 1.
SELECT league_id, player_name, count(*) AS n_games, avg(tenths) / 10 AS mean_fp,
       coalesce(stddev_samp(tenths) / 10, 1) AS std_fp
FROM {{scored_lines}}
WHERE player_name IS NOT NULL
GROUP BY ALL
