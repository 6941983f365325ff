-- The latest successful fetch of each url.
SELECT * EXCLUDE (html) FROM raw_pages
WHERE http_status = 200
QUALIFY 1 = row_number() OVER (
    PARTITION BY kind, league_id, url ORDER BY fetched_at DESC, page_id DESC
)
