-- The features of every projection.
WITH rated AS {{adjusted_ratings}}
SELECT slate_id, player_id, p.league_id, p.game_date, p.team, p.opp, p.fp, p.salary, fp_value, mins,
       pts, reb, ast, stl, blk, tov, c.ortg, c.drtg, games, o.ortg AS l_ortg, d.drtg AS l_drtg,
       f.drtg AS dscore
FROM {{player_pool}} p
JOIN (SELECT DISTINCT * EXCLUDE (league_id, game_date) FROM projections) USING (slate_id, player_id)
JOIN {{slate_context}} c USING (slate_id, league_id, game_date)
LEFT JOIN rated o ON o.league_id = p.league_id AND o.as_of = p.game_date - 1 AND o.team = p.team
LEFT JOIN rated d ON d.league_id = p.league_id AND d.as_of = p.game_date - 1 AND d.team = p.opp
LEFT JOIN {{fantasy_defense}} f ON f.league_id = p.league_id AND f.as_of = p.game_date - 1
                               AND f.defense = p.opp
