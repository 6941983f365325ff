-- The rating store after one run on the rows that arrived before 2021-01-27 and one on all rows.
WITH arrivals AS (
    SELECT league_id, game_date, epoch(logged_at) AS second FROM team_games
    UNION ALL SELECT league_id, game_date, epoch(loaded_at) FROM box_scores
), touched AS (
    SELECT DISTINCT league_id, game_date + later::INT AS as_of, true AS touched
    FROM arrivals, range(16) AS days(later)
    WHERE second >= epoch(DATE '2021-01-27') AND game_date >= DATE '2020-12-22'
), earlier AS (
    WITH team_games AS (FROM team_games WHERE epoch(logged_at) < epoch(DATE '2021-01-27')),
         box_scores AS (FROM box_scores WHERE epoch(loaded_at) < epoch(DATE '2021-01-27'))
    SELECT league_id, as_of, defense AS team, drtg AS old_dscore FROM {{fantasy_defense}}
), latest AS (
    SELECT league_id, as_of, defense AS team, drtg AS dscore FROM {{fantasy_defense}}
)
SELECT league_id, as_of, team, ortg, drtg, dscore, old_dscore, coalesce(touched, false) AS touched
FROM {{adjusted_ratings}}
LEFT JOIN latest USING (league_id, as_of, team)
LEFT JOIN earlier USING (league_id, as_of, team)
LEFT JOIN touched USING (league_id, as_of)
