WITH totals AS (
    SELECT league_id, player_name, count(*) AS n_games,
           [sum(fg), sum(fga), sum(fg3), sum(fg3a), sum(ft), sum(fta), sum(orb), sum(trb), sum(ast),
            sum(stl), sum(blk), sum(tov), sum(pf), sum(pts), sum(plus_minus), sum(tenths) / 10]
               AS sums
    FROM {{scored_lines}}
    WHERE player_name IS NOT NULL
    GROUP BY ALL
    HAVING sum(tenths) > 150 * count(*)
), means AS (
    SELECT * EXCLUDE (sums), [coalesce(total, 0) / n_games FOR total IN sums] AS profile FROM totals
)
SELECT *, [x / sqrt(list_dot_product(profile, profile)) FOR x IN profile] AS unit_profile FROM means
