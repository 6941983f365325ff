WITH first_pools AS {{slate_pools}}, scored AS {{attach_actuals}}, lineups AS (
    SELECT p.slate_id, round_no, sum(p.fp) AS projected,
           sum(round(coalesce(actual, 0) * 10)) / 10 AS result
    FROM {{portfolio_picks}}
    JOIN (SELECT DISTINCT * FROM projections) p ON p.slate_id = pool AND p.player_id = id
    LEFT JOIN scored s ON s.slate_id = pool AND s.player_id = id
    GROUP BY ALL
)
SELECT slate_id, first(result ORDER BY round_no) AS first_actual, max(result) AS best_actual,
       first(round_no ORDER BY result DESC, round_no) AS best_round, avg(result) AS mean_actual,
       avg(projected) AS mean_projected
FROM lineups SEMI JOIN scored USING (slate_id)
GROUP BY ALL
