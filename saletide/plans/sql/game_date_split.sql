WITH records AS (SELECT *, lower(shop_name) = 'arcadune' AS is_primary FROM {{clean_basic_history}}),
cutoffs AS (
    SELECT app_id, count(DISTINCT record_date) AS n_dates,
           list_sort(list(DISTINCT record_date))[greatest(1, 4 * n_dates // 5)] AS cutoff_date
    FROM records WHERE is_primary GROUP BY app_id HAVING count(*) >= 10
)
SELECT app_id, n_dates, cutoff_date, count(*) FILTER (is_primary AND record_date <= cutoff_date) AS train_records,
       count(*) FILTER (is_primary AND record_date > cutoff_date) AS test_records,
       count(*) FILTER (record_date <= cutoff_date) AS train_records_all_shops
FROM cutoffs JOIN records USING (app_id) GROUP BY app_id, n_dates, cutoff_date
