WITH listed AS (SELECT DISTINCT * FROM projections), uses AS (
    SELECT league_id, team AS raw_code FROM listed UNION ALL SELECT league_id, opp FROM listed
), recoded AS (
    SELECT u.league_id, raw_code, coalesce(a.code, raw_code) AS code, count(*) AS n_uses
    FROM uses u LEFT JOIN team_aliases a ON a.league_id = u.league_id AND alias_code = raw_code
    WHERE raw_code IS NOT NULL
    GROUP BY ALL
)
SELECT league_id, raw_code, code,
       EXISTS (FROM teams t WHERE t.league_id = r.league_id AND t.code = r.code) AS known, n_uses
FROM recoded r
