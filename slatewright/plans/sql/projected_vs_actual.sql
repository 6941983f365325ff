SELECT slate_id, round_no, player_id, league_id, game_date, name_key, p.team, p.opp, p.loc, salary,
       fp, tenths / 10 AS actual
FROM {{saved_picks}}
JOIN {{player_pool}} p USING (slate_id, player_id)
SEMI JOIN box_scores USING (league_id, game_date)
LEFT JOIN {{keyed_lines}} USING (league_id, game_date, name_key)
ORDER BY game_date, name_key, round_no
