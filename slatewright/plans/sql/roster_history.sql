WITH days AS (
    SELECT league_id, name_key, game_date, max(team) AS team FROM {{keyed_lines}} GROUP BY ALL
), marked AS (
    SELECT *, if(team = lag(team) OVER w AND game_date - lag(game_date) OVER w <= 28, 0, 1) AS starts
    FROM days WINDOW w AS (PARTITION BY league_id, name_key ORDER BY game_date)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY league_id, name_key ORDER BY game_date) AS spell
    FROM marked
), spells AS (
    SELECT league_id, name_key, spell, team, min(game_date) AS began, max(game_date) AS ended
    FROM numbered GROUP BY ALL
)
SELECT league_id, name_key, began + 1 AS valid_from,
       least(ended + 28, lead(began) OVER (PARTITION BY league_id, name_key ORDER BY spell))
           AS valid_to,
       team
FROM spells
