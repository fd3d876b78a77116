SELECT count(*) AS n_rows, count(DISTINCT app_id) AS n_games, count(DISTINCT game_title) AS n_titles,
       count(DISTINCT shop_name) AS n_shops, min(record_date) AS first_date, max(record_date) AS last_date,
       (SELECT count(*) FROM {{incomplete_records}}) AS incomplete_rows,
       (SELECT count(*) FROM {{duplicate_records}} WHERE is_surplus) AS surplus_rows
FROM price_history
