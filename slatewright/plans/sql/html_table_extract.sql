SELECT page_id, n_tables, table_idx, row_idx, len(cells) > 0 AND len(data_cells) = 0 AS is_header,
       cells
FROM {{page_rows}}
