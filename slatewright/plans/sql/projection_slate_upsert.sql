WITH batch AS (
    FROM {{ingest_projections}}
    WHERE slate_id IS NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY slate_id)
)
SELECT slate_id, league_id, game_date, player_id, player_name, pos, team, opp, fp, salary,
       'stored' AS origin
FROM (SELECT DISTINCT * FROM projections) ANTI JOIN batch USING (slate_id)
UNION ALL
SELECT slate_id, league_id, game_date, NULL, player_name, pos, team, opp, fp, salary, 'page'
FROM batch
