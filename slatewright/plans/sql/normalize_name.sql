-- Every spelling with its key. DuckDB's strip_accents fits Latin, Greek and Cyrillic names.
WITH spellings AS (
    SELECT player_name FROM box_scores UNION SELECT player_name FROM projections
), split AS (
    SELECT s.player_name,
           string_split(strip_accents(coalesce(a.player_name, s.player_name)), ' ') AS tokens
    FROM spellings s LEFT JOIN name_aliases a ON a.alias_name = s.player_name
    WHERE s.player_name IS NOT NULL
)
SELECT player_name, concat_ws(' ', replace(tokens[1], '.', ''), tokens[2]) AS name_key FROM split
