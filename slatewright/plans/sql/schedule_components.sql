WITH RECURSIVE games AS {{season_results}}, links AS (
    SELECT league_id, unnest([offense, defense]) AS team, unnest([defense, offense]) AS other
    FROM games
), reached AS (
    SELECT league_id, team, team AS member FROM links
    UNION
    SELECT r.league_id, r.team, l.other
    FROM reached r JOIN links l ON l.league_id = r.league_id AND l.team = r.member
)
SELECT league_id, team, min(member) AS component, count(*) AS n_teams FROM reached GROUP BY ALL
