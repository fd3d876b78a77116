WITH weeks AS (
    SELECT app_id, shop_id, date_trunc('week', record_date)::DATE + 6 AS week_end, count(*) AS n, avg(sales_percentage) AS d
    FROM {{series_records}} WHERE sales_percentage BETWEEN -100 AND 100 GROUP BY ALL
), games AS (
    SELECT app_id, unnest(list(DISTINCT shop_id)) AS shop_id,
           generate_series(min(week_end), max(week_end), INTERVAL 7 DAY) AS sundays
    FROM weeks GROUP BY app_id
)
SELECT app_id, shop_id, week_end, coalesce(n, 0) AS n_records,
       coalesce(last_value(d IGNORE NULLS) OVER (PARTITION BY app_id, shop_id ORDER BY week_end), 0) AS discount
FROM (SELECT app_id, shop_id, unnest(sundays)::DATE AS week_end FROM games) LEFT JOIN weeks USING (app_id, shop_id, week_end)
