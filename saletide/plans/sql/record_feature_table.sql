WITH features AS (
    SELECT r.*, c.* EXCLUDE (seq, record_date), price_min, price_max, price_mean, price_median, price_std,
           price_q25, price_q75, p.* EXCLUDE (seq), g.* EXCLUDE (seq, gap_days),
           coalesce(last_sale_pct, 0) AS last_sale_pct, coalesce(inter_sale_days, 0) AS inter_sale_days,
           coalesce(avg_inter_sale_days, 0) AS avg_inter_sale_days, coalesce(std_inter_sale_days, 0) AS std_inter_sale_days,
           coalesce(sale_pct_lag1, 0) AS sale_pct_lag1, coalesce(sale_pct_lag2, 0) AS sale_pct_lag2,
           coalesce(sale_pct_lag3, 0) AS sale_pct_lag3,
           coalesce(DATE '2026-04-01' - release_date, 0)::INT AS days_since_release,
           coalesce(historical_low, 0) AS historical_low, coalesce(mature_flag, 0) AS mature_flag,
           coalesce(early_access_flag, 0) AS early_access_flag, coalesce(tag_count, 0) AS tag_count
    FROM {{series_records}} r
    JOIN {{record_calendar_features}} c USING (seq)
    JOIN {{record_price_features}} p USING (seq)
    JOIN {{record_gap_features}} g USING (seq)
    JOIN {{last_sale_asof}} USING (seq)
    JOIN {{series_price_stats}} USING (app_id, shop_id)
    LEFT JOIN {{inter_sale_stats}} USING (app_id, shop_id)
    LEFT JOIN {{game_info_dimension}} d ON d.app_id = regexp_replace(r.app_id, '\.0+$', '')
    LEFT JOIN {{game_price_summary}} s ON s.app_id = d.app_id
)
SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL
