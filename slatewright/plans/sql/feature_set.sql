SELECT * FROM {{saved_picks}} JOIN {{player_features}} USING (slate_id, player_id)
