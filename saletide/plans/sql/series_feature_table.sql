WITH cleaned AS {{clean_strict_history}}
SELECT * FROM (
    -- The cleaned rows stand in for the history below, with a title so that none is filtered out.
    WITH price_history AS (SELECT * REPLACE ('' AS game_title) FROM cleaned)
    SELECT r.*, price_min, price_max, price_mean, price_median, price_std, price_q25, price_q75,
           p.* EXCLUDE (seq, days_since_first_record, days_since_historical_low), days_since_historical_low,
           span_days AS sales_duration_days,
           coalesce(r.record_date - max(r.record_date) FILTER (sales_percentage > 0) OVER (PARTITION BY app_id, shop_id), 0)::INT
               AS days_since_last_sale,
           coalesce(r.record_date - release_date, 0)::INT AS days_since_release,
           month, quarter, is_holiday_season, season_winter, season_spring, season_summer, season_fall
    FROM cleaned r
    JOIN {{record_price_features}} p USING (seq)
    JOIN {{record_calendar_features}} USING (seq)
    JOIN {{series_price_stats}} USING (app_id, shop_id)
    LEFT JOIN {{game_info_dimension}} USING (app_id)
)
