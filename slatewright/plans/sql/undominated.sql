-- The caller's choices that are worth more than every cheaper one. Smaller ids win ties.
SELECT * FROM choices
QUALIFY coalesce(worth > max(worth) OVER (
    PARTITION BY pool, pos ORDER BY salary, worth DESC, ids
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), true)
