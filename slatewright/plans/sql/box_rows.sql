-- The player rows of every box page, with their status, stats and FP in tenths.
WITH sides AS (
    SELECT *, if(table_idx = 0, 'Away', 'Home') AS loc FROM {{page_rows}}
    WHERE n_tables >= 2 AND table_idx IN (0, n_tables // 2)
), players AS (
    SELECT page_id, loc, r.row_idx, r.cells[1] AS player_name, h.cells AS headers, r.cells,
           r.cells[list_position(h.cells, 'MP')] AS minutes_played,
           [r.cells[list_position(h.cells, stat)]
            FOR stat IN ['PTS', 'TRB', 'AST', 'BLK', 'STL', 'TOV']] AS texts
    FROM sides r JOIN sides h USING (page_id, loc)
    WHERE h.row_idx = 1 AND r.row_idx > 1 AND r.cells[1] NOT IN ('Reserves', 'Team Totals')
), typed AS (
    SELECT *, [coalesce(try_cast(text AS INT), 0) FOR text IN texts] AS stats FROM players
)
SELECT *, list_dot_product(stats::DOUBLE[], [10, 12, 15, 30, 30, -10]::DOUBLE[]) AS tenths,
       CASE WHEN minutes_played[:3] IN ('Did', 'Not') THEN 'inactive'
            WHEN list_count(texts) < 6 THEN 'missing_stat'
            WHEN list_bool_and([text SIMILAR TO '[0-9]{0,9}' FOR text IN texts]) THEN 'played'
            ELSE 'bad_stat' END AS status
FROM typed
