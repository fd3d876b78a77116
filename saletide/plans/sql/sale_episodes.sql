WITH islands AS (
    SELECT *, grid_date - row_number() OVER (PARTITION BY app_id, is_on_sale ORDER BY grid_date)::INT AS island,
           max(grid_date) OVER (PARTITION BY app_id) AS last_day
    FROM {{daily_price_grid}}
)
SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY island)::INT AS episode_no,
       min(grid_date) AS start_date, max(grid_date) AS end_date, count(*)::INT AS duration_days,
       max(discount_percentage) AS max_discount, bool_or(grid_date = last_day) AS is_open
FROM islands WHERE is_on_sale = 1 GROUP BY app_id, island
