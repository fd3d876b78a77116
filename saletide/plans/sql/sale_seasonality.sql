WITH days AS (
    SELECT month(grid_date) AS month, count(*) AS game_days, count(*) FILTER (is_on_sale = 1) AS on_sale_days
    FROM {{daily_price_grid}} GROUP BY ALL
), sales AS (
    SELECT month(start_date) AS month, count(*) AS n_sales, count(DISTINCT app_id) AS n_games,
           avg(max_discount) AS mean_discount, stddev_samp(max_discount) AS std_discount,
           avg(duration_days) AS mean_duration_days
    FROM {{sale_episodes}} GROUP BY ALL
)
SELECT month::INT AS month, on_sale_days / game_days AS on_sale_share, mean_discount, std_discount, mean_duration_days,
       coalesce(COLUMNS(['game_days', 'on_sale_days', 'n_sales', 'n_games']), 0)
FROM range(1, 13) year(month) LEFT JOIN days USING (month) LEFT JOIN sales USING (month)
