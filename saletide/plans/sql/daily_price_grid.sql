WITH used AS (
    SELECT *, coalesce(lower(shop_name) = 'arcadune', false) AS is_primary FROM {{clean_basic_history}}
    QUALIFY is_primary OR NOT bool_or(is_primary) OVER (PARTITION BY app_id)
), calendar AS (
    SELECT app_id, first(game_title ORDER BY record_date, seq) AS game_title,
           unnest(generate_series(min(record_date), max(record_date), INTERVAL 1 DAY))::DATE AS grid_date
    FROM used GROUP BY app_id
), days AS (
    SELECT app_id, record_date AS grid_date, min(price) AS p, max(regular_price) AS r, max(sales_percentage) AS d
    FROM used GROUP BY ALL
), filled AS (
    SELECT app_id, grid_date, game_title, last_value(p IGNORE NULLS) OVER past AS price,
           coalesce(last_value(r IGNORE NULLS) OVER past, arg_min(r, grid_date) OVER (PARTITION BY app_id)) AS regular_price,
           coalesce(last_value(d IGNORE NULLS) OVER past, 0) AS discount_percentage
    FROM calendar LEFT JOIN days USING (app_id, grid_date)
    WINDOW past AS (PARTITION BY app_id ORDER BY grid_date ROWS UNBOUNDED PRECEDING)
)
SELECT * REPLACE (coalesce(price, regular_price) AS price), if(discount_percentage > 0, 1, 0) AS is_on_sale FROM filled
