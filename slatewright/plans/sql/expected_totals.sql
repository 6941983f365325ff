-- The mean of each portfolio lineup's total, if its players repeat their recent games.
SELECT slate_id, round_no, sum(coalesce(mean_fp, round(p.fp * 1e6) / 1e6)) AS mean_total
FROM {{lineup_portfolio}} p JOIN {{player_form}} USING (slate_id, player_id)
GROUP BY ALL
