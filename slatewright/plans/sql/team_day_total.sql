SELECT league_id, game_date, team, count(*) AS n_rows, sum(coalesce(pts, 0))::BIGINT AS pts,
       sum(tenths) / 10 AS fp
FROM {{scored_lines}}
GROUP BY ALL
