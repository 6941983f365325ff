WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                         'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
), uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(lowered, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, in_lang, count(doc) AS own
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (own + 5) // sum(own + 5) OVER one_source AS p,
           1 + 1000000000::HUGEINT * (in_lang + 5) // sum(in_lang + 5) OVER one_source AS q
    FROM counts
    WINDOW one_source AS (PARTITION BY lang, source)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum(abs(x.p - y.p)), 0)::BIGINT AS value
    FROM sources a
    JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE own > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
