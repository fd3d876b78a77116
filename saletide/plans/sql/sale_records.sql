-- The discounted records, each with the sale records before it in its series.
SELECT app_id, shop_id, seq, record_date AS sale_date, sales_percentage AS sale_pct,
       (record_date - lag(record_date) OVER series)::INT AS inter_sale_days,
       lag(sales_percentage, 1) OVER series AS sale_pct_lag1, lag(sales_percentage, 2) OVER series AS sale_pct_lag2,
       lag(sales_percentage, 3) OVER series AS sale_pct_lag3
FROM {{series_records}} WHERE sales_percentage > 0
WINDOW series AS (PARTITION BY app_id, shop_id ORDER BY record_date, seq)
