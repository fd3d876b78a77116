SELECT seq, (price - price_min) / (price_max - price_min + 0.01) AS price_position,
       coalesce(record_date - historical_low_date, 0)::INT AS days_since_historical_low,
       (record_date - min(record_date) OVER (PARTITION BY app_id))::INT AS days_since_first_record,
       coalesce(lag(price, 1) OVER series, price) AS lagged_price_1,
       coalesce(lag(price, 7) OVER series, price) AS lagged_price_7,
       coalesce(avg(price) OVER (series ROWS 6 PRECEDING), 0) AS price_rolling_mean_7d,
       coalesce(stddev_samp(price) OVER (series ROWS 6 PRECEDING), 0) AS price_rolling_std_7d,
       coalesce(avg(price) OVER (series ROWS 29 PRECEDING), 0) AS price_rolling_mean_30d,
       coalesce(stddev_samp(price) OVER (series ROWS 29 PRECEDING), 0) AS price_rolling_std_30d,
       coalesce(price - lag(price) OVER series, 0) AS price_change,
       coalesce(price_change / nullif(lag(price) OVER series, 0), 0) AS price_pct_change,
       regular_price - price AS discount_amount, if(sales_percentage > 0, 1, 0) AS is_on_sale
FROM {{series_records}} JOIN {{series_price_stats}} USING (app_id, shop_id)
WINDOW series AS (PARTITION BY app_id, shop_id ORDER BY record_date, seq)
