WITH shop AS (
    SELECT record_date, days_until_next_sale AS wait,
           (month + abs(sin_doy) + abs(cos_doy) + abs(sin_doy2) + abs(cos_doy2)) / 5 AS a
    FROM {{pooled_feature_table}} WHERE shop_id = '61'
), sides AS (
    SELECT *, record_date > (SELECT list_sort(list(record_date))[greatest(1, 4 * count(*) // 5)] FROM shop) AS is_test FROM shop
), test AS (
    SELECT wait, (SELECT avg(wait) FROM sides WHERE NOT is_test) AS m,
           (a - min(a) OVER ()) / (max(a) OVER () - min(a) OVER () + 1e-6) AS s
    FROM sides WHERE is_test
), forecasts AS (
    SELECT wait, unnest(['train_mean', 'raised_mean', 'seasonal_mean']) AS model_name,
           unnest([m, 1.02 * m, m * (0.85 + 0.3 * s)]) - wait AS miss
    FROM test
)
SELECT model_name, count(*) AS n_test, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       1 - avg(miss * miss) / nullif(var_pop(wait), 0) AS r2, row_number() OVER (ORDER BY mae, model_name)::INT AS mae_rank
FROM forecasts GROUP BY model_name
