-- Distinct named stat lines with their name key.
SELECT * FROM {{scored_lines}} JOIN {{normalize_name}} USING (player_name)
