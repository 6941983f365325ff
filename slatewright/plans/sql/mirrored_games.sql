-- Each scheduled game once per side.
SELECT league_id, game_date, page_id, table_idx, unnest(['Home', 'Away']) AS loc,
       unnest([home, away]) AS offense, unnest([away, home]) AS defense,
       unnest([home_score, away_score]) AS score
FROM {{schedule_extract}}
