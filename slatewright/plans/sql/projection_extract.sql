SELECT page_id, league_id, slate_id, game_date, row_idx, data_cells AS cells,
       CASE WHEN len(data_cells) != 11 THEN 'incomplete_row'
            WHEN len(lines) < 7 THEN 'cut_player_cell' END AS problem
FROM {{projection_rows}}
WHERE len(data_cells) > 0
