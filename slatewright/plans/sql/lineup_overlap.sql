WITH lineups AS (
    SELECT slate_id, round_no, list_distinct(list(player_id)) AS players
    FROM entered_lineups GROUP BY ALL
)
SELECT slate_id, a.round_no AS round_a, b.round_no AS round_b,
       len(list_intersect(a.players, b.players)) AS n_shared,
       len(list_distinct(a.players || b.players)) AS n_either, n_shared = n_either AS identical
FROM lineups a JOIN lineups b USING (slate_id)
WHERE a.round_no < b.round_no
