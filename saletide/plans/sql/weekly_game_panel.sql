WITH used AS (
    SELECT *, coalesce(lower(shop_name) = 'arcadune', false) AS is_primary
    FROM {{clean_basic_history}} WHERE sales_percentage BETWEEN -100 AND 100
    QUALIFY is_primary OR NOT bool_or(is_primary) OVER ()
), weeks AS (
    SELECT app_id, date_trunc('week', record_date)::DATE + 6 AS week_end, avg(sales_percentage) AS d FROM used GROUP BY ALL
), calendar AS (
    SELECT app_id, unnest((SELECT generate_series(min(week_end), max(week_end), INTERVAL 7 DAY) FROM weeks))::DATE AS week_end
    FROM (SELECT DISTINCT app_id FROM weeks)
), filled AS (
    SELECT *, last_value(d IGNORE NULLS) OVER (PARTITION BY app_id ORDER BY week_end) AS carried
    FROM calendar LEFT JOIN weeks USING (app_id, week_end)
), seasoned AS (
    SELECT app_id, week_end, coalesce(carried, 0) AS discount FROM filled WINDOW game AS (PARTITION BY app_id)
    QUALIFY count(carried) OVER game >= 104 AND count_if(carried > 0) OVER game >= 5
), panel AS (
    SELECT * FROM seasoned WHERE (SELECT count(DISTINCT app_id) FROM seasoned) >= 3
    UNION ALL
    SELECT app_id, week_end, coalesce(d, 0) FROM filled WHERE (SELECT count(DISTINCT app_id) FROM seasoned) < 3
    QUALIFY count_if(d > 0) OVER (PARTITION BY app_id) >= 3
)
SELECT *, if(stddev_pop(discount) OVER game > 1e-9, (discount - avg(discount) OVER game) / stddev_pop(discount) OVER game, 0) AS z_score
FROM panel WINDOW game AS (PARTITION BY app_id)
