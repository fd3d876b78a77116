SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY record_date, seq) AS record_no
FROM {{clean_basic_history}} WHERE app_id IN (SELECT app_id FROM forecast_requests)
