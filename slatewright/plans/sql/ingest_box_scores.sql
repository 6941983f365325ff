WITH latest AS (
    SELECT league_id, game_date, home,
           first(page_id ORDER BY fetched_at DESC, page_id DESC) AS page_id
    FROM raw_pages WHERE kind = 'box' AND http_status = 200 GROUP BY ALL
)
SELECT league_id, game_date, page_id, loc, if(loc = 'Home', home, away) AS team,
       if(loc = 'Home', away, home) AS opp, row_idx, player_name, nullif(minutes_played, '') AS mp,
       stats[1] AS pts, stats[2] AS trb, stats[3] AS ast, stats[4] AS blk, stats[5] AS stl,
       stats[6] AS tov, tenths / 10 AS fp
FROM (SELECT DISTINCT league_id, game_date, home, away FROM {{schedule_extract}})
JOIN latest USING (league_id, game_date, home)
JOIN {{box_rows}} USING (page_id)
WHERE status = 'played'
