-- The newest log row per league, day and offense.
SELECT league_id, game_date, offense, log_id, defense, score
FROM team_games
QUALIFY log_id = max(log_id) OVER (PARTITION BY league_id, game_date, offense)
