WITH days AS (SELECT app_id, shop_id, sale_date AS record_date, count(*) AS day_count FROM {{sale_records}} GROUP BY ALL)
SELECT a.*, sum(b.day_count)::BIGINT AS sale_count_180d
FROM days a JOIN days b ON a.app_id = b.app_id AND a.shop_id = b.shop_id AND a.record_date - b.record_date BETWEEN 0 AND 179
GROUP BY ALL
