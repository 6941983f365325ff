WITH pools AS {{slate_pools}}
SELECT DISTINCT slate_id, player_id, player_name, pos, fp, p.salary
FROM projections p JOIN {{best_of_pools}} ON pool = slate_id AND list_contains(ids, player_id)
