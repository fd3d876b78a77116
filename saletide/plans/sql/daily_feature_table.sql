WITH days AS (
    SELECT g.*, if(is_on_sale = 1, duration_days, NULL) AS episode_days, if(is_on_sale = 1, grid_date, NULL) AS sale_day
    FROM {{daily_price_grid}} g ASOF LEFT JOIN {{sale_episodes}} e ON g.app_id = e.app_id AND grid_date >= start_date
), features AS (
    SELECT * EXCLUDE (episode_days, sale_day),
           sin(2 * pi() * month(grid_date) / 12) AS month_sin, cos(2 * pi() * month(grid_date) / 12) AS month_cos,
           sin(2 * pi() * (isodow(grid_date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(grid_date) - 1) / 7) AS dow_cos,
           (month(grid_date) IN (6, 7))::INT AS is_summer_sale, (month(grid_date) = 11)::INT AS is_autumn_sale,
           (month(grid_date) = 12)::INT AS is_winter_sale,
           lag(price, 1) OVER game AS price_lag_1, lag(price, 7) OVER game AS price_lag_7,
           lag(price, 14) OVER game AS price_lag_14, (price - price_lag_7) / nullif(price_lag_7, 0) AS price_momentum_7,
           avg(price) OVER (game ROWS 6 PRECEDING) AS rolling_price_mean_7,
           stddev_samp(price) OVER (game ROWS 6 PRECEDING) AS rolling_price_std_7,
           avg(price) OVER (game ROWS 29 PRECEDING) AS rolling_price_mean_30,
           stddev_samp(price) OVER (game ROWS 29 PRECEDING) AS rolling_price_std_30,
           (grid_date - coalesce(max(sale_day) OVER earlier, min(grid_date) OVER game))::INT AS days_since_last_sale,
           coalesce(avg(episode_days) OVER earlier, 0) AS avg_sale_duration
    FROM days
    WINDOW game AS (PARTITION BY app_id ORDER BY grid_date),
           earlier AS (PARTITION BY app_id ORDER BY grid_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT f.*, days_to_next_sale, target_duration_days, target_discount_pct
FROM features f JOIN {{next_sale_labels}} USING (app_id, grid_date)
WHERE price_lag_1 + price_lag_14 + price_momentum_7 + rolling_price_std_7 + rolling_price_std_30 IS NOT NULL
