-- The records that belong to a series.
SELECT * FROM {{clean_basic_history}} WHERE shop_id IS NOT NULL
