WITH sides AS (
    SELECT page_id, table_idx, p.league_id, game_date, row_idx, code,
           try_cast(regexp_extract(cells[2], '^[0-9]{1,9}$') AS INT) AS score
    FROM {{current_pages}} p
    JOIN {{page_rows}} USING (page_id)
    JOIN teams t ON t.league_id = p.league_id AND city = cells[1]
    WHERE kind = 'scoreboard' AND table_idx % 3 = 0 AND table_idx < n_tables - 3
)
SELECT page_id, table_idx, h.league_id, h.game_date, h.code AS home, a.code AS away,
       h.score AS home_score, a.score AS away_score
FROM sides h JOIN sides a USING (page_id, table_idx)
WHERE h.row_idx = 1 AND a.row_idx = 0
