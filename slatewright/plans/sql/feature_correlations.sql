WITH inputs AS (
    SELECT unnest(range(16))::INT AS feature_idx,
           unnest(['blk', 'salary', 'drtg', 'games', 'stl', 'l_drtg', 'mins', 'l_ortg', 'tov', 'reb',
                   'ast', 'fp_value', 'fp', 'ortg', 'pts', 'dscore']) AS feature
), observed AS (
    SELECT unnest(range(16))::INT AS feature_idx, unnest(features) AS x, actual,
           actual - features[13] AS miss
    FROM {{select_features}}
    WHERE actual IS NOT NULL
)
SELECT feature_idx, feature, count(x) AS n_rows, nullif(corr(x, actual), 'NaN') AS corr_actual,
       nullif(corr(x, miss), 'NaN') AS corr_error
FROM inputs LEFT JOIN observed USING (feature_idx)
GROUP BY ALL
