-- The best lineup at each total salary, for the caller's pools (pool, id, pos, salary, worth).
WITH fronts AS (
    WITH choices AS (
        SELECT pool, pos, a.salary + b.salary AS salary, a.worth + b.worth AS worth,
               [a.id, b.id] AS ids
        FROM pools a JOIN pools b USING (pool, pos)
        WHERE pos != 'C' AND a.id < b.id
        UNION ALL
        SELECT pool, pos, salary, worth, [id] FROM pools WHERE pos = 'C'
    ) FROM {{undominated}}
), fours AS (
    WITH choices AS (
        SELECT pool, a.pos, a.salary + b.salary AS salary, a.worth + b.worth AS worth,
               a.ids || b.ids AS ids
        FROM fronts a JOIN fronts b USING (pool)
        WHERE a.pos IN ('PG', 'SF') AND b.pos = if(a.pos = 'PG', 'SG', 'PF')
    ) FROM {{undominated}}
), frontcourts AS (
    WITH choices AS (
        SELECT pool, a.pos, a.salary + b.salary AS salary, a.worth + b.worth AS worth,
               a.ids || b.ids AS ids
        FROM fours a JOIN fronts b USING (pool)
        WHERE a.pos = 'SF' AND b.pos = 'C'
    ) FROM {{undominated}}
)
SELECT pool, a.salary + b.salary AS salary, a.worth + b.worth AS worth, a.ids || b.ids AS ids
FROM fours a JOIN frontcourts b USING (pool)
WHERE a.pos = 'PG'
