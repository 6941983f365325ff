-- The players that each page's lineups are picked from, valued in millionths.
SELECT page_id AS pool, row_idx AS id, pos, salary::BIGINT AS salary, round(fp * 1e6)::BIGINT AS worth
FROM {{ingest_projections}}
WHERE fp IS NOT NULL AND salary IS NOT NULL
QUALIFY row_idx = min(row_idx) OVER (PARTITION BY page_id, player_name, pos, team, salary)
