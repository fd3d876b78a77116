SELECT app_id, shop_id, count(*) AS n_records, min(record_date) AS first_date, max(record_date) AS last_date,
       (last_date - first_date)::INT AS span_days, min(price) AS price_min, max(price) AS price_max,
       avg(price) AS price_mean, coalesce(stddev_samp(price), 0) AS price_std, quantile_cont(price, 0.25) AS price_q25,
       quantile_cont(price, 0.5) AS price_median, quantile_cont(price, 0.75) AS price_q75,
       first(record_date ORDER BY price, record_date) FILTER (price IS NOT NULL) AS historical_low_date
FROM {{series_records}} GROUP BY app_id, shop_id
