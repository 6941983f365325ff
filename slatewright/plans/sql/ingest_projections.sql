WITH listed AS (
    SELECT *,
           [try_cast(regexp_extract(cell, '^[+-]?[0-9.]+$') AS DOUBLE) FOR cell IN data_cells] AS x
    FROM {{projection_rows}}
    WHERE len(data_cells) = 11
)
SELECT page_id, row_idx, league_id, slate_id, game_date, lines[2] AS player_name, lines[3] AS pos,
       lines[6] AS team, lines[4] AS opp, lines[7] AS game, x[2] AS fp,
       try_cast(regexp_extract(replace(data_cells[3][2:], ',', ''), '^[0-9]{1,9}$') AS INT) AS salary,
       x[4] AS fp_value, x[5] AS mins, x[6] AS pts, x[7] AS reb, x[8] AS ast, x[9] AS stl,
       x[10] AS blk, x[11] AS tov, (pos = 'PG')::INT AS is_pg, (pos = 'SG')::INT AS is_sg,
       (pos = 'SF')::INT AS is_sf, (pos = 'PF')::INT AS is_pf, (pos = 'C')::INT AS is_c
FROM listed
WHERE len(lines) >= 7
