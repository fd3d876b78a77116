WITH gaps AS (
    SELECT *, (record_date - lag(record_date) OVER (PARTITION BY app_id, shop_id ORDER BY record_date, seq))::INT AS gap_days,
           if(sales_percentage > 0, record_date, NULL) AS sale_day
    FROM {{series_records}}
)
SELECT seq, gap_days, lag(gap_days) OVER series AS prev_gap_days, lag(sales_percentage) OVER series AS prev_discount,
       lag(price) OVER series AS prev_price, lead(gap_days) OVER series AS next_gap_days,
       lead(sales_percentage) OVER series AS next_discount,
       avg(sales_percentage) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg_discount_3,
       avg(gap_days) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg_gap_3,
       max(sales_percentage) OVER (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS max_discount_5,
       (record_date - coalesce(lag(sale_day IGNORE NULLS) OVER series, min(record_date) OVER series))::INT AS days_since_last_sale
FROM gaps
WINDOW series AS (PARTITION BY app_id, shop_id ORDER BY record_date, seq)
