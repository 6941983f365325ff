SELECT league_id, opp, coalesce(pos, 'UNK') AS pos, count(*) AS n_rows, median(perf) AS perf
FROM {{group_zscore}}
JOIN {{normalize_name}} USING (player_name)
LEFT JOIN {{usual_positions}} USING (league_id, name_key)
GROUP BY ALL
