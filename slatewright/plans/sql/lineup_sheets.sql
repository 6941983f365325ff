WITH first_pools AS (
    SELECT DISTINCT {league_id: league_id, game_date: game_date, slate_id: slate_id} AS pool,
           p.* EXCLUDE (pool)
    FROM {{slate_pools}} p JOIN projections ON slate_id = p.pool AND player_id = id
), lineups AS (
    SELECT pool, round_no, sum(worth) / 1e6 AS total_fp, sum(salary)::BIGINT AS total_salary,
           list(id ORDER BY list_position(['PG', 'SG', 'SF', 'PF', 'C'], pos), id) AS ids
    FROM {{portfolio_picks}} JOIN first_pools USING (pool, id)
    GROUP BY ALL
)
SELECT pool.*, round_no, ids[1] AS pg_1, ids[2] AS pg_2, ids[3] AS sg_1, ids[4] AS sg_2,
       ids[5] AS sf_1, ids[6] AS sf_2, ids[7] AS pf_1, ids[8] AS pf_2, ids[9] AS c_1, total_fp,
       total_salary
FROM lineups
