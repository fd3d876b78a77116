WITH sales AS (SELECT * FROM {{sale_records}} QUALIFY seq = min(seq) OVER (PARTITION BY app_id, shop_id, sale_date))
SELECT r.seq, r.app_id, r.shop_id, record_date, (sale_date - record_date)::INT AS days_until_next_sale, sale_pct AS next_sale_pct
FROM {{series_records}} r ASOF LEFT JOIN sales s ON r.app_id = s.app_id AND r.shop_id = s.shop_id AND record_date < sale_date
