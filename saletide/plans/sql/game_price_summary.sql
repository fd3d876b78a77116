SELECT g.app_id, g.game_title, min(record_date) AS first_price_record, max(record_date) AS latest_price_record,
       (max(record_date) - min(record_date))::INT AS days_tracked, min(price) AS historical_low
FROM {{game_info_dimension}} g LEFT JOIN {{finite_history}} h ON g.app_id = regexp_replace(h.app_id, '\.0+$', '')
GROUP BY g.app_id, g.game_title
