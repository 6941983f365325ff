WITH games AS {{point_windows}}, rounds AS {{adjustment_rounds}}, stops AS (
    SELECT league_id, part, min(round_no) AS round_no
    FROM {{misfits}}
    WHERE round(misfit, 9) < 1 OR round_no = 50
    GROUP BY ALL
)
SELECT league_id, part AS as_of, team, ortg, drtg
FROM rounds JOIN stops USING (league_id, part, round_no)
