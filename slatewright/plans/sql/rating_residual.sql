WITH games AS (
    SELECT league_id, 0 AS part, offense, defense, score::DOUBLE AS x FROM {{season_results}}
), rounds AS {{adjustment_rounds}}, changes AS (
    SELECT league_id, round_no,
           greatest(abs(ortg - lag(ortg) OVER w), abs(drtg - lag(drtg) OVER w)) AS change
    FROM rounds WINDOW w AS (PARTITION BY league_id, team ORDER BY round_no)
)
SELECT league_id, round_no, max(misfit) AS residual, max(change) AS max_change
FROM {{misfits}} JOIN changes USING (league_id, round_no)
GROUP BY ALL
