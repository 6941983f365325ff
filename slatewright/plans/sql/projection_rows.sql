-- The rows of the current pages' player tables, with the lines of the player cell.
SELECT *,
       [regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
        FOR line IN string_split(data_cells[1], chr(10)) IF line NOT SIMILAR TO '[\s\pZ]*'] AS lines
FROM {{current_pages}} JOIN {{page_rows}} USING (page_id)
WHERE kind = 'projections' AND table_idx = 3
