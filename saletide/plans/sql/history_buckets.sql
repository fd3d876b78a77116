SELECT app_id, (max(record_date) - min(record_date)) / 365.25::DOUBLE AS history_years,
       count(DISTINCT record_date) FILTER (sales_percentage > 0) AS sale_dates,
       sale_dates / greatest(history_years, 1e-6) AS sales_per_year,
       CASE WHEN history_years < 1 THEN NULL WHEN history_years <= 2 THEN '1y_2y' WHEN history_years <= 3 THEN '2y_3y'
            WHEN history_years <= 5 THEN '4y_5y' ELSE '5y_plus' END
       || CASE WHEN sales_per_year < 3 THEN '__f_0_3' WHEN sales_per_year < 8 THEN '__f_3_8' ELSE '__f_8_inf' END AS bucket
FROM {{clean_basic_history}} WHERE lower(shop_name) = 'arcadune' GROUP BY app_id
