WITH games AS (
    SELECT app_id, count(*) AS n, list(grid_date ORDER BY grid_date) AS days,
           list(days_to_next_sale ORDER BY grid_date) AS waits, unnest([0, 1, 2]) AS fold_no
    FROM {{daily_feature_table}} WHERE days_to_next_sale IS NOT NULL GROUP BY app_id HAVING n >= 30
), folds AS (
    SELECT *, n // 4 AS n_valid, n - (3 - fold_no) * n_valid AS n_train, list_avg(waits[:n_train]) AS mean_wait FROM games
)
SELECT app_id, fold_no, n_train, n_valid, days[n_train] AS train_end, days[n_train + 1] AS valid_start,
       days[n_train + n_valid] AS valid_end,
       list_avg(list_transform(waits[n_train + 1:n_train + n_valid], lambda w: abs(w - mean_wait))) AS mean_days_mae
FROM folds
