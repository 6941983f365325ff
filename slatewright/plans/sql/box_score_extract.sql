SELECT page_id, loc, row_idx, league_id, game_date, player_name, headers, cells, status
FROM {{current_pages}} JOIN {{box_rows}} USING (page_id)
WHERE kind = 'box'
