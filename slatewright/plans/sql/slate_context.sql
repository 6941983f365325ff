WITH sides AS (
    SELECT DISTINCT slate_id, league_id, game_date, game_date - 1 AS as_of,
           unnest([home, away]) AS team
    FROM {{recoded_projections}}
)
SELECT slate_id, league_id, game_date, count(team) / 2 AS games, avg(r.ortg) AS ortg,
       avg(r.drtg) AS drtg, count(team) FILTER (r.ortg IS NULL OR r.drtg IS NULL) AS n_unrated
FROM sides LEFT JOIN {{adjusted_ratings}} r USING (league_id, as_of, team)
GROUP BY ALL
