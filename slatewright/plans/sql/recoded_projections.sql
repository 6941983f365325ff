-- Distinct projections with the codes of their home and away side.
SELECT p.*, coalesce(h.code, p.team) AS home, coalesce(a.code, p.opp) AS away
FROM {{keyed_projections}} p
LEFT JOIN team_aliases h ON h.league_id = p.league_id AND h.alias_code = p.team
LEFT JOIN team_aliases a ON a.league_id = p.league_id AND a.alias_code = p.opp
