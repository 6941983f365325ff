-- Ratings after 0 to 50 rounds, for the caller's games (league_id, part, offense, defense, x).
WITH RECURSIVE rated AS (
    SELECT 0 AS round_no, league_id, part, attacks, if(attacks, offense, defense) AS team,
           avg(x) AS rating
    FROM (SELECT *, unnest([true, false]) AS attacks FROM games)
    GROUP BY ALL
    UNION ALL
    SELECT o.round_no + 1, g.league_id, g.part, g.attacks, if(g.attacks, offense, defense),
           avg(x + if(g.attacks, o.rating - d.rating, d.rating - o.rating) / 2)
    FROM (SELECT *, unnest([true, false]) AS attacks FROM games) g
    JOIN rated o ON o.league_id = g.league_id AND o.part = g.part AND o.team = offense AND o.attacks
    JOIN rated d ON d.league_id = g.league_id AND d.part = g.part AND d.team = defense
                AND NOT d.attacks
    WHERE o.round_no < 50
    GROUP BY ALL
)
SELECT round_no, league_id, part, team, max(rating) FILTER (attacks) AS ortg,
       max(rating) FILTER (NOT attacks) AS drtg
FROM rated
GROUP BY ALL
