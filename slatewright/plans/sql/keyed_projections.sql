-- Distinct projections with their name key.
SELECT DISTINCT * FROM projections JOIN {{normalize_name}} USING (player_name)
