WITH pools AS {{slate_pools}}, per_salary AS (
    SELECT pool, salary, max(worth) AS worth FROM {{lineup_front}} GROUP BY ALL
)
SELECT pool AS slate_id, cap, max(worth) / 1e6 AS best_fp,
       first(salary ORDER BY worth DESC, salary) AS total_salary
FROM (SELECT *, unnest(range(40000, 70001, 5000))::INT AS cap FROM per_salary)
WHERE salary <= cap
GROUP BY ALL
