WITH keyed AS (
    SELECT *, coalesce(app_id, game_title, 'unknown_game') AS game_key, coalesce(shop_id, shop_name, 'unknown_shop') AS shop_key
    FROM {{finite_history}}
)
SELECT seq, game_key, shop_key,
       CASE WHEN coalesce(sales_percentage, 0) = 0 THEN 0
            ELSE lead(record_date) OVER timeline - record_date END::INT AS sales_duration_days,
       coalesce(price = min(price) OVER (PARTITION BY game_key), false) AS is_historical_low
FROM keyed
WINDOW timeline AS (PARTITION BY game_key, shop_key ORDER BY record_date NULLS LAST, seq)
