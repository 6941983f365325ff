WITH logged AS (
    SELECT league_id, game_date, offense AS team, score FROM {{newest_entries}}
    WHERE score IS NOT NULL
)
SELECT league_id, game_date, team, score AS log_score, pts AS box_pts,
       CASE WHEN score IS NULL THEN 'no_log' WHEN pts IS NULL THEN 'no_box'
            WHEN score = pts THEN 'match' ELSE 'mismatch' END AS status
FROM logged FULL JOIN {{team_day_total}} USING (league_id, game_date, team)
