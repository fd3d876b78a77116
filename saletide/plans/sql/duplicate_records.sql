SELECT seq, app_id, shop_name, record_date, min(seq) OVER copies AS first_seq, count(*) OVER copies AS group_size,
       seq > min(seq) OVER copies AS is_surplus
FROM {{finite_history}}
WINDOW copies AS (PARTITION BY app_id, game_title, record_date, price, regular_price, sales_percentage,
                               shop_id, shop_name, currency)
QUALIFY group_size > 1
