WITH leagues AS (SELECT league_id, list_sort(list(DISTINCT code)) AS codes FROM teams GROUP BY ALL)
SELECT league_id, game_date, offense, defense, len(codes)::INT AS width,
       list_position(codes, offense) - 1 AS offense_index,
       list_position(codes, defense) - 1 AS defense_index
FROM {{newest_entries}} JOIN leagues USING (league_id)
WHERE list_has_all(codes, [offense, defense])
