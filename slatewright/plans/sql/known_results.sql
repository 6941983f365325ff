-- For each window, named by its last day, the newest results that had arrived by the next noon.
SELECT league_id, game_date, part, offense, defense, score::DOUBLE AS x
FROM (SELECT *, game_date + unnest(range(16))::INT AS part FROM team_games)
WHERE game_date >= DATE '2020-12-22' AND epoch_us(logged_at) < epoch_us(part + INTERVAL 36 HOUR)
QUALIFY log_id = max(log_id) OVER (PARTITION BY league_id, game_date, offense, part)
    AND score IS NOT NULL
