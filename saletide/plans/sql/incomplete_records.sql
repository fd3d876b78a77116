WITH marked AS (
    SELECT seq, app_id,
           concat_ws(',', if(app_id IS NULL, 'app_id', NULL), if(game_title IS NULL, 'game_title', NULL),
                     if(record_date IS NULL, 'record_date', NULL), if(price IS NULL, 'price', NULL),
                     if(regular_price IS NULL, 'regular_price', NULL), if(sales_percentage IS NULL, 'sales_percentage', NULL),
                     if(shop_id IS NULL, 'shop_id', NULL), if(shop_name IS NULL, 'shop_name', NULL),
                     if(currency IS NULL, 'currency', NULL)) AS missing_columns
    FROM {{finite_history}}
)
SELECT seq, app_id, len(string_split(missing_columns, ','))::INT AS missing_count, missing_columns
FROM marked WHERE missing_columns <> ''
