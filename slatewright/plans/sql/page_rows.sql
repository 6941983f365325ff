-- Every table row with its cells, and with its td cells alone. Of the named entities, only the
-- ones listed here are decoded.
WITH tables AS (
    SELECT page_id, n_tables, generate_subscripts(tables, 1)::INT - 1 AS table_idx,
           regexp_extract_all(unnest(tables), '(?is)<tr\b.*?</tr>') AS table_rows
    FROM {{page_tables}}
), elements AS (
    SELECT * EXCLUDE (table_rows), generate_subscripts(table_rows, 1)::INT - 1 AS row_idx,
           regexp_extract_all(unnest(table_rows), '(?is)<t[dh]\b.*?</t[dh]>') AS marked_up
    FROM tables
), decoded AS (
    SELECT *, [
        array_to_string([
            CASE WHEN piece ILIKE '&#x%' THEN chr(('0x' || piece[4:-2])::INT)
                 WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
                 ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                                    '&apos;': '''', '&nbsp;': chr(160), '&eacute;': 'é'}[piece], piece)
            END
            FOR piece IN regexp_extract_all(regexp_replace(cell, '<[^>]*>', '', 'g'), '&#?\w+;|[^&]+|&')
        ], '') FOR cell IN marked_up
    ] AS raw_texts
    FROM elements
), cleaned AS (
    SELECT *, [
        replace(regexp_replace(coalesce(raw, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), e'\r\n', e'\n')
        FOR raw IN raw_texts
    ] AS texts,
    [greatest(try_cast(regexp_extract(cell, '(?i)^[^>]*\scolspan="?(\d+)', 1) AS INT), 1)
     FOR cell IN marked_up] AS spans
    FROM decoded
)
SELECT page_id, n_tables, table_idx, row_idx,
       flatten([repeat([text], spans[i]) FOR text, i IN texts]) AS cells,
       [text FOR text, i IN texts IF marked_up[i] ILIKE '<td%'] AS data_cells
FROM cleaned
