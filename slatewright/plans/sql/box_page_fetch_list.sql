WITH fetches AS (FROM raw_pages WHERE kind = 'box')
SELECT league_id, game_date, home, strftime(game_date, '%Y%m%d0') || home AS page_key,
       'Stats/stats_' || game_date || '.csv' AS file_path, count(page_id) AS n_attempts,
       max(fetched_at) AS last_attempt
FROM (SELECT DISTINCT league_id, game_date, home FROM {{schedule_extract}})
ANTI JOIN (FROM fetches WHERE http_status = 200) USING (league_id, game_date, home)
LEFT JOIN fetches USING (league_id, game_date, home)
GROUP BY ALL
