-- The distinct players of each saved lineup.
SELECT DISTINCT slate_id, round_no, player_id FROM entered_lineups
