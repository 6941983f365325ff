WITH scheduled AS (
    SELECT league_id, game_date, count(DISTINCT (home, away)) AS games
    FROM {{schedule_extract}} GROUP BY ALL
), loaded AS (
    SELECT league_id, game_date, count(DISTINCT if(loc = 'Home', [team, opp], [opp, team])) AS games,
           count(*) AS lines, sum(round(fp * 10)) / 10 AS fp
    FROM {{ingest_box_scores}} GROUP BY ALL
)
SELECT league_id, game_date, coalesce(s.games, 0) AS n_games, coalesce(l.games, 0) AS n_loaded,
       coalesce(lines, 0) AS n_rows, coalesce(fp, 0) AS total_fp,
       CASE n_games WHEN 0 THEN 'no_games' WHEN n_loaded THEN 'complete' ELSE 'incomplete' END
           AS status
FROM (SELECT DISTINCT league_id, game_date FROM raw_pages)
LEFT JOIN scheduled s USING (league_id, game_date)
LEFT JOIN loaded l USING (league_id, game_date)
