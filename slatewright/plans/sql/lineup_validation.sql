SELECT slate_id, round_no, count(player_id) AS n_players,
       count(player_id) FILTER (salary IS NULL) AS n_unknown,
       coalesce(sum(salary), 0)::BIGINT AS total_salary,
       n_players = 9 AND coalesce(string_agg(pos, '|' ORDER BY pos), '') = 'C|PF|PF|PG|PG|SF|SF|SG|SG'
           AS quota_ok,
       total_salary <= 60000 AS cap_ok, quota_ok AND cap_ok AND n_unknown = 0 AS valid
FROM {{saved_picks}} LEFT JOIN (SELECT DISTINCT * FROM projections) USING (slate_id, player_id)
GROUP BY slate_id, round_no
