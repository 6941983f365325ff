WITH first_pools AS {{page_pools}}
SELECT page_id, round_no, row_idx, slate_id, game_date, player_name, pos, fp, salary
FROM {{portfolio_picks}} JOIN {{ingest_projections}} ON page_id = pool AND row_idx = id
