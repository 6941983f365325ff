SELECT league_id, game_date, team, player_name, tenths / 10 AS fp FROM {{scored_lines}}
