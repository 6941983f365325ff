WITH lines AS (
    SELECT *, count(DISTINCT team) OVER (PARTITION BY league_id, name_key, game_date) AS n_teams
    FROM {{keyed_lines}}
)
SELECT league_id, name_key, list_sort(list(DISTINCT player_name)) AS spellings,
       count(DISTINCT game_date) FILTER (n_teams > 1) AS n_clash_days
FROM lines
GROUP BY ALL
HAVING len(spellings) > 1 OR n_clash_days > 0
