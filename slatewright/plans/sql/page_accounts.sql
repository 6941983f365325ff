-- Each successful fetch's status and stored rows after one run, for pages whose tables are flat.
WITH judged AS (
    SELECT *, regexp_replace(
               coalesce(html, ''), '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g'
           ) AS visible,
           len(regexp_extract_all(visible, '(?i)<table\b')) AS n_opened,
           CASE WHEN 1 < row_number() OVER same_page THEN 'superseded'
                WHEN n_opened > len(regexp_extract_all(visible, '(?i)</table\b'))
                  OR n_opened < MAP {'scoreboard': 1, 'box': 2, 'projections': 4}[kind]
                THEN 'quarantined' ELSE 'read' END AS verdict
    FROM raw_pages
    WHERE http_status = 200 AND kind IN ('scoreboard', 'box', 'projections')
    WINDOW same_page AS (
        PARTITION BY kind, league_id,
                     if(kind = 'box', coalesce(game_date || home, page_id::VARCHAR), url)
        ORDER BY fetched_at DESC, page_id DESC
    )
), stored AS (
    WITH raw_pages AS (SELECT * REPLACE (if(verdict = 'read', html, NULL) AS html) FROM judged)
    SELECT page_id FROM {{schedule_extract}}
    UNION ALL SELECT page_id FROM {{ingest_box_scores}}
    UNION ALL SELECT page_id FROM {{ingest_projections}}
)
SELECT page_id, league_id, kind, game_date, verdict AS status, count(stored.page_id) AS n_rows
FROM judged LEFT JOIN stored USING (page_id)
GROUP BY ALL
