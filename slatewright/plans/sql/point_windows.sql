-- Each result in each of its 16 daily windows.
SELECT league_id, game_date + unnest(range(16))::INT AS part, offense, defense, score::DOUBLE AS x
FROM {{season_results}}
