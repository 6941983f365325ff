SELECT slate_id, player_id, league_id, game_date, fp, actual, actual - fp AS fp_error
FROM {{attach_actuals}}
WHERE n_matches > 0
