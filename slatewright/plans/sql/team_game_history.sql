WITH raw_pages AS (
    FROM raw_pages WHERE game_date BETWEEN DATE '2021-01-24' AND DATE '2021-02-07'
)
FROM {{mirrored_games}}
