SELECT league_id, game_date, count(*) AS n_pages,
       sum(len(range(0, n_tables - 3, 3)))::BIGINT AS n_games
FROM {{page_tables}} SEMI JOIN {{current_pages}} USING (page_id)
WHERE kind = 'scoreboard'
GROUP BY ALL
