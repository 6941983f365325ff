WITH listed AS {{recoded_projections}}, own AS (
    SELECT slate_id, player_id,
           coalesce(first(l.team ORDER BY l.game_date DESC, l.team DESC), 'UNK') AS player_team
    FROM listed p
    LEFT JOIN {{keyed_lines}} l ON l.league_id = p.league_id AND l.name_key = p.name_key
                               AND p.game_date - l.game_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT slate_id, player_id, league_id, game_date, name_key, pos, player_team,
       if(player_team = home, 'Home', 'Away') AS loc, if(player_team = home, home, away) AS team,
       if(player_team = home, away, home) AS opp, fp, salary
FROM listed JOIN own USING (slate_id, player_id)
