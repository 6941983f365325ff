WITH listed AS {{recoded_projections}}, ratings AS {{known_ratings}}, own AS (
    SELECT slate_id, player_id,
           coalesce(first(l.team ORDER BY l.game_date DESC, l.team DESC), 'UNK') AS player_team
    FROM listed p
    LEFT JOIN {{keyed_lines}} l ON l.league_id = p.league_id AND l.name_key = p.name_key
                               AND p.game_date - l.game_date BETWEEN 1 AND 28
                               AND epoch_us(l.loaded_at) < epoch_us(p.game_date + INTERVAL 12 HOUR)
    GROUP BY ALL
), pool AS (
    SELECT slate_id, player_id, league_id, game_date, fp, player_team,
           if(player_team = home, home, away) AS team, if(player_team = home, away, home) AS opp
    FROM listed JOIN own USING (slate_id, player_id)
), context AS (
    SELECT slate_id, league_id, game_date, avg(ortg) AS ortg, avg(drtg) AS drtg,
           count(team) / 2 AS games
    FROM (SELECT DISTINCT slate_id, league_id, game_date, unnest([home, away]) AS team FROM listed)
    LEFT JOIN ratings USING (league_id, game_date, team)
    GROUP BY ALL
)
SELECT pool.*, ortg, drtg, games, l_ortg, l_drtg, dscore, actual
FROM pool
JOIN context USING (slate_id, league_id, game_date)
LEFT JOIN (SELECT league_id, game_date, team, ortg AS l_ortg FROM ratings)
     USING (league_id, game_date, team)
LEFT JOIN (SELECT league_id, game_date, team AS opp, drtg AS l_drtg FROM ratings)
     USING (league_id, game_date, opp)
LEFT JOIN {{known_fantasy_defense}} USING (league_id, game_date, opp)
LEFT JOIN (SELECT slate_id, player_id, actual FROM {{attach_actuals}}) USING (slate_id, player_id)
