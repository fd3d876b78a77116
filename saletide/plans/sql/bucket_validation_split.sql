WITH days AS (
    SELECT bucket, grid_date, days_to_next_sale::DOUBLE AS days_to_next_sale,
           target_duration_days::DOUBLE AS target_duration_days, target_discount_pct
    FROM {{daily_feature_table}} JOIN {{history_buckets}} USING (app_id)
    WHERE bucket IS NOT NULL AND days_to_next_sale IS NOT NULL
), cutoffs AS (
    SELECT bucket,
           list_sort(list(DISTINCT grid_date))[greatest(1, count(DISTINCT grid_date) * 4 // 5)] AS cutoff_date
    FROM days GROUP BY bucket HAVING count(*) >= 20 AND max(grid_date) > cutoff_date
), misses AS (
    SELECT bucket, target, cutoff_date, grid_date <= cutoff_date AS is_training,
           label - avg(label) FILTER (grid_date <= cutoff_date) OVER (PARTITION BY bucket, target) AS miss
    FROM (UNPIVOT days ON days_to_next_sale, target_duration_days, target_discount_pct INTO NAME target VALUE label)
    JOIN cutoffs USING (bucket)
)
SELECT bucket, target, cutoff_date,
       count(*) FILTER (is_training) AS n_train,
       count(*) FILTER (NOT is_training) AS n_valid,
       sqrt(avg(miss * miss) FILTER (is_training)) AS mean_train_rmse,
       avg(abs(miss)) FILTER (NOT is_training) AS mean_valid_mae
FROM misses GROUP BY ALL
