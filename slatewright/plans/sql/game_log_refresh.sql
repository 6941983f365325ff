WITH added AS (
    SELECT league_id, game_date, offense, defense, score, true AS added
    FROM {{mirrored_games}} ANTI JOIN team_games USING (league_id, game_date)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY league_id, game_date, offense
        ORDER BY page_id DESC, table_idx DESC, loc = 'Home' DESC
    )
)
FROM (FROM added UNION ALL SELECT * EXCLUDE (log_id), false FROM {{newest_entries}})
WHERE game_date BETWEEN DATE '2021-01-23' AND DATE '2021-02-07'
