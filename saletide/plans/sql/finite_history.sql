-- The price history with NaN and infinite numbers as null.
SELECT seq, app_id, game_title, record_date,
       CASE WHEN isfinite(price) THEN price END AS price,
       CASE WHEN isfinite(regular_price) THEN regular_price END AS regular_price,
       CASE WHEN isfinite(sales_percentage) THEN sales_percentage END AS sales_percentage,
       shop_id, shop_name, currency
FROM price_history
