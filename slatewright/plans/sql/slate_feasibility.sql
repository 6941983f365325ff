WITH listed AS (
    SELECT *, pos IN ('PG', 'SG', 'SF', 'PF', 'C') AND fp IS NOT NULL AND salary >= 0 AS eligible,
           row_number() OVER (PARTITION BY slate_id, pos, eligible ORDER BY salary) AS place
    FROM (SELECT DISTINCT * FROM projections)
), totals AS (
    SELECT slate_id, count(*) AS n_players, count(*) FILTER (eligible) AS n_eligible,
           list(salary) FILTER (eligible AND place <= if(pos = 'C', 1, 2)) AS cheapest
    FROM listed GROUP BY ALL
)
SELECT slate_id, n_players, n_eligible,
       if(len(cheapest) = 9, list_sum(cheapest), NULL)::BIGINT AS min_salary,
       CASE WHEN min_salary IS NULL THEN 'short' WHEN min_salary > 60000 THEN 'over_cap'
            ELSE 'ok' END AS status
FROM totals
