-- 25 lineups for each of the caller's first_pools, discounting the picked players each time.
WITH RECURSIVE state AS (
    SELECT 0 AS round_no, false AS picked, * FROM first_pools
    UNION ALL (
        WITH pools AS (FROM state WHERE round_no < 25)
        SELECT round_no + 1, list_contains(ids, id) AS taken, pool, id, pos, p.salary,
               if(taken, floor(worth * 95 / 100)::BIGINT, worth)
        FROM pools p JOIN {{best_of_pools}} USING (pool)
    )
)
SELECT pool, round_no, id FROM state WHERE picked
