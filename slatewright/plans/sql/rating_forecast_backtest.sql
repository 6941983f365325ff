WITH windows AS {{point_windows}}, rated AS {{adjusted_ratings}}, offenses AS (
    SELECT r.league_id, as_of + 1 AS game_date, offense, ortg, avg(x) AS scored
    FROM rated r JOIN windows w ON w.league_id = r.league_id AND part = as_of AND offense = team
    GROUP BY ALL
), defenses AS (
    SELECT r.league_id, as_of + 1 AS game_date, defense, drtg, avg(x) AS allowed
    FROM rated r JOIN windows w ON w.league_id = r.league_id AND part = as_of AND defense = team
    GROUP BY ALL
)
SELECT league_id, count(*) AS n_rows, avg(abs(score - (ortg + drtg) / 2)) AS mae_adjusted,
       avg(abs(score - (scored + allowed) / 2)) AS mae_plain
FROM {{season_results}}
JOIN offenses USING (league_id, game_date, offense)
JOIN defenses USING (league_id, game_date, defense)
GROUP BY ALL
