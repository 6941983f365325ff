WITH newest AS {{newest_entries}}, copies AS (
    SELECT league_id, game_date, offense, count(*) AS n_copies, count(DISTINCT score) > 1 AS revised
    FROM team_games GROUP BY ALL
)
SELECT n.*, n_copies, revised,
       EXISTS (FROM newest m WHERE m.league_id = n.league_id AND m.game_date = n.game_date
                               AND m.offense = n.defense AND m.defense = n.offense) AS mirrored
FROM newest n JOIN copies USING (league_id, game_date, offense)
