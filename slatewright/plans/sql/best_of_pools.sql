-- The best lineup of each of the caller's pools under the cap.
SELECT pool, unnest(min({loss: -worth, salary: salary, ids: ids}))
FROM {{lineup_front}}
WHERE salary <= 60000
GROUP BY pool
