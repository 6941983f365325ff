WITH expected AS (
    SELECT league_id, DATE '2020-12-22' + unnest(range(48))::INT AS game_date FROM teams
)
SELECT *, EXISTS (FROM raw_pages p WHERE p.league_id = m.league_id AND p.game_date = m.game_date
                                     AND kind = 'scoreboard' AND http_status = 200) AS has_page
FROM (FROM expected EXCEPT SELECT league_id, game_date FROM team_games) m
