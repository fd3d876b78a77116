SELECT app_id, shop_id, update_id, record_date, price, regular_price, sales_percentage,
       if(sales_percentage > 0, 1, 0) AS is_on_sale, min(price) OVER series AS lowest_price
FROM {{finite_updates}}
WHERE currency = 'USD' AND app_id IS NOT NULL AND game_title IS NOT NULL AND shop_id IS NOT NULL AND record_date IS NOT NULL
WINDOW series AS (PARTITION BY app_id, shop_id)
QUALIFY row_number() OVER (series ORDER BY record_date DESC, fetched_at DESC, update_id DESC) = 1
