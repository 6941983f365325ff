WITH first_pools AS {{slate_pools}}
SELECT slate_id, round_no, player_id, league_id, game_date, name_key, pos, team, opp, loc, fp, salary
FROM {{portfolio_picks}} JOIN {{player_pool}} ON slate_id = pool AND player_id = id
