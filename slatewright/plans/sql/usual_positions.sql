-- The position that projections most often give each name key.
SELECT league_id, name_key, first(pos ORDER BY n DESC, pos) AS pos
FROM (SELECT league_id, name_key, pos, count(*) AS n FROM {{keyed_projections}} GROUP BY ALL)
GROUP BY ALL
