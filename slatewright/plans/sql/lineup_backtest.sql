WITH lineups AS (
    SELECT slate_id, round_no, count(*) AS n_players, count(*) - count(actual) AS n_absent,
           sum(coalesce(fp, 0)) AS projected, sum(round(coalesce(actual, 0) * 10)) / 10 AS actual
    FROM {{saved_picks}} JOIN {{attach_actuals}} USING (slate_id, player_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY slate_id ORDER BY actual DESC))::INT AS place FROM lineups
