-- The newest log rows of the season that have a score.
SELECT * FROM {{newest_entries}} WHERE score IS NOT NULL AND game_date >= DATE '2020-12-22'
