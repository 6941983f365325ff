WITH urls AS (
    SELECT league_id, url, list(page_id ORDER BY fetched_at, page_id) AS fetches
    FROM raw_pages WHERE kind = 'box' AND http_status = 200 GROUP BY ALL
), players AS (
    SELECT page_id, loc, player_name, first(tenths ORDER BY row_idx) / 10 AS fp
    FROM {{box_rows}} WHERE status = 'played' GROUP BY ALL
)
SELECT league_id, url, loc, player_name, earliest.fp AS old_fp, latest.fp AS new_fp
FROM (FROM urls JOIN players ON page_id = fetches[1]) earliest
FULL JOIN (FROM urls JOIN players ON page_id = fetches[-1]) latest
    USING (league_id, url, loc, player_name)
WHERE earliest.fp IS DISTINCT FROM latest.fp
