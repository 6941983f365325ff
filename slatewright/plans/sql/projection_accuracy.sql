SELECT league_id, pos, count(*) AS n_projected, count(actual) AS n_scored, avg(actual - fp) AS bias,
       avg(abs(actual - fp)) AS mae, sqrt(avg((actual - fp) ** 2)) AS rmse
FROM {{attach_actuals}}
WHERE fp IS NOT NULL
GROUP BY ALL
