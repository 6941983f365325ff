SELECT league_id, game_date, team, count(*) AS n_rows,
       count(*) FILTER (make_timestamp(epoch_us(loaded_at))::DATE - game_date >= 2) AS n_late,
       sum(tenths) / 10 AS fp
FROM {{scored_lines}}
GROUP BY ALL
