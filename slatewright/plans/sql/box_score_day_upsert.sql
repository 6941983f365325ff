WITH batch AS {{ingest_box_scores}}
SELECT league_id, game_date, player_name, team, opp, loc, mp, pts, trb, ast, blk, stl, tov,
       tenths / 10 AS fp, 'stored' AS origin
FROM {{scored_lines}} ANTI JOIN batch USING (league_id, game_date)
UNION ALL BY NAME
SELECT * EXCLUDE (page_id, row_idx), 'page' AS origin FROM batch
