SELECT seq, min(price) OVER past AS price_min, max(price) OVER past AS price_max, avg(price) OVER past AS price_mean,
       coalesce(stddev_samp(price) OVER past, 0) AS price_std,
       (price - price_min) / (price_max - price_min + 0.01) AS price_position,
       coalesce(record_date - (min(if(price IS NULL, NULL, {'price': price, 'day': record_date})) OVER past).day, 0)::INT
           AS days_since_historical_low,
       avg(inter_sale_days) OVER past AS avg_inter_sale_days
FROM {{series_records}} LEFT JOIN {{sale_records}} USING (app_id, shop_id, seq)
WINDOW past AS (PARTITION BY app_id, shop_id ORDER BY record_date, seq)
