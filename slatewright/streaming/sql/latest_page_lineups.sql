WITH pools AS {{page_pools}}
SELECT p.league_id, url, row_idx, page_id, p.slate_id, player_name, pos, fp, p.salary
FROM {{ingest_projections}} p
JOIN raw_pages USING (page_id)
JOIN {{best_of_pools}} ON pool = page_id AND list_contains(ids, row_idx)
