-- The pooled features and labels of every row, before gaps are filled.
WITH engineered AS {{series_feature_table}}, summaries AS {{game_price_summary}}
SELECT seq, app_id, game_title, record_date, shop_id, shop_name,
       COLUMNS(* EXCLUDE (seq, app_id, game_title, record_date, shop_id, shop_name))::DOUBLE
FROM (
    WITH price_history AS (SELECT * REPLACE ('' AS game_title) FROM engineered)
    SELECT e.* EXCLUDE (price, sales_percentage, currency, days_since_last_sale),
           days_since_sale_record AS days_since_last_sale, last_sale_pct, inter_sale_days, avg_inter_sale_days,
           std_inter_sale_days, sale_pct_lag1, sale_pct_lag2, sale_pct_lag3, days_to_winter_sale, days_to_spring_sale,
           days_to_summer_sale, days_to_autumn_sale, days_to_lunar_new_year, days_to_nearest_event,
           sin_doy, cos_doy, sin_doy2, cos_doy2, DATE '2026-04-01' - release_date AS game_age_days, days_tracked,
           historical_low, mature_flag AS mature, early_access_flag AS early_access,
           e.record_date - min(e.record_date) OVER (PARTITION BY app_id) AS days_since_first_record,
           days_until_next_sale, next_sale_pct
    FROM engineered e
    JOIN {{next_sale_record_labels}} USING (seq, app_id, shop_id)
    JOIN {{last_sale_asof}} USING (seq)
    JOIN {{record_calendar_features}} USING (seq)
    LEFT JOIN {{inter_sale_stats}} USING (app_id, shop_id)
    LEFT JOIN {{game_info_dimension}} USING (app_id)
    LEFT JOIN summaries USING (app_id)
)
