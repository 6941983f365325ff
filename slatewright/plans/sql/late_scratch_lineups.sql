WITH best AS (
    WITH pools AS {{slate_pools}}
    SELECT pool AS slate_id, loss AS least_loss, unnest(ids) AS scratched_id FROM {{best_of_pools}}
), pools AS (
    SELECT [slate_id, scratched_id] AS pool, id, pos, salary, worth
    FROM {{slate_pools}} p JOIN best ON p.pool = slate_id AND id != scratched_id
)
SELECT slate_id, scratched_id, list_sort(ids) AS player_ids, (loss - least_loss) / 1e6 AS fp_lost
FROM {{best_of_pools}} RIGHT JOIN best ON pool = [slate_id, scratched_id]
