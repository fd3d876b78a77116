WITH sales AS (SELECT * FROM {{sale_records}} QUALIFY seq = max(seq) OVER (PARTITION BY app_id, shop_id, sale_date))
SELECT r.seq, sale_date AS last_sale_date, sale_pct AS last_sale_pct, (record_date - sale_date)::INT AS days_since_sale_record,
       inter_sale_days, sale_pct_lag1, sale_pct_lag2, sale_pct_lag3
FROM {{series_records}} r ASOF LEFT JOIN sales s ON r.app_id = s.app_id AND r.shop_id = s.shop_id AND record_date >= sale_date
