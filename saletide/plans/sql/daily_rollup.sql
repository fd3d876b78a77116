SELECT app_id, record_date, count(*) AS n_updates, min(price) AS price, max(regular_price) AS regular_price,
       max(sales_percentage) AS discount_percentage
FROM {{finite_updates}}
WHERE currency = 'USD' AND app_id IS NOT NULL AND game_title IS NOT NULL AND record_date IS NOT NULL
GROUP BY app_id, record_date
