-- The misfit of the caller's games under each of the caller's rounds.
SELECT g.league_id, g.part, o.round_no, 2 * sum(abs(2 * x - o.ortg - d.drtg)) AS misfit
FROM games g
JOIN rounds o ON o.league_id = g.league_id AND o.part = g.part AND o.team = offense
JOIN rounds d ON d.league_id = g.league_id AND d.part = g.part AND d.team = defense
             AND d.round_no = o.round_no
GROUP BY ALL
