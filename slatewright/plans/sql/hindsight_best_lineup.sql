WITH scored AS {{attach_actuals}}, pools AS (
    SELECT pool, id, p.pos, p.salary, round(coalesce(actual, 0) * 10)::BIGINT AS worth
    FROM {{slate_pools}} p LEFT JOIN scored ON slate_id = pool AND player_id = id
), chosen AS (
    SELECT slate_id, sum(worth) AS tenths
    FROM {{best_lineup}} JOIN pools ON slate_id = pool AND player_id = id
    GROUP BY ALL
)
SELECT slate_id, -loss / 10 AS perfect_actual, salary AS perfect_salary,
       tenths / 10 AS chosen_actual, (-loss - tenths) / 10 AS regret
FROM chosen SEMI JOIN scored USING (slate_id) JOIN {{best_of_pools}} ON pool = slate_id
