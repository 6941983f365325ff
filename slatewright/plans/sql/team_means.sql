WITH games AS (FROM {{newest_entries}} WHERE score IS NOT NULL)
SELECT league_id, team, coalesce(o.n, 0) AS n_for, o.mean AS mean_scored,
       coalesce(d.n, 0) AS n_against, d.mean AS mean_allowed
FROM (SELECT league_id, offense AS team, count(*) AS n, avg(score) AS mean FROM games GROUP BY ALL) o
FULL JOIN (
    SELECT league_id, defense AS team, count(*) AS n, avg(score) AS mean FROM games GROUP BY ALL
) d USING (league_id, team)
