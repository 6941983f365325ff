SELECT slate_id, player_id, f.league_id, f.game_date,
       [blk, f.salary, drtg, games, stl, l_drtg, mins, l_ortg, tov, reb, ast, fp_value, f.fp, ortg,
        pts, dscore] AS features,
       actual
FROM {{player_features}} f LEFT JOIN {{attach_actuals}} USING (slate_id, player_id)
WHERE list_count(features) = 16
