WITH picks AS (
    SELECT *, count(DISTINCT round_no) OVER (PARTITION BY slate_id) AS n_saved FROM {{saved_picks}}
)
SELECT slate_id, player_id, player_name, pos, count(*) AS n_lineups, min(round_no) AS first_round,
       count(*) / max(n_saved) AS exposure
FROM picks LEFT JOIN (SELECT DISTINCT * FROM projections) USING (slate_id, player_id)
WHERE player_id IS NOT NULL
GROUP BY ALL
