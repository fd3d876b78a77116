SELECT g.app_id, grid_date, is_on_sale, (start_date - grid_date)::INT AS days_to_next_sale,
       coalesce(duration_days, 0) AS target_duration_days, coalesce(max_discount, 0) AS target_discount_pct
FROM {{daily_price_grid}} g ASOF LEFT JOIN {{sale_episodes}} e ON g.app_id = e.app_id AND grid_date < start_date
