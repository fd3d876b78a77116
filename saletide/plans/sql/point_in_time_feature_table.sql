WITH sales AS (
    SELECT seq, sales_percentage AS last_sale_pct, (record_date - lag(record_date) OVER w)::INT AS inter_sale_days,
           lag(sales_percentage, 1) OVER w AS sale_pct_lag1, lag(sales_percentage, 2) OVER w AS sale_pct_lag2,
           lag(sales_percentage, 3) OVER w AS sale_pct_lag3
    FROM {{series_records}} WHERE sales_percentage > 0
    WINDOW w AS (PARTITION BY app_id, shop_id ORDER BY record_date, seq)
), known AS (
    SELECT r.*, last_value(s.seq IGNORE NULLS) OVER past AS sale_seq,
           coalesce(stddev_samp(inter_sale_days) OVER past, 0) AS std_inter_sale_days,
           quantile_cont(price, 0.25) OVER past AS price_q25, median(price) OVER past AS price_median,
           quantile_cont(price, 0.75) OVER past AS price_q75
    FROM {{series_records}} r LEFT JOIN sales s ON s.seq = r.seq
    WINDOW past AS (PARTITION BY app_id, shop_id ORDER BY record_date, r.seq)
), features AS (
    SELECT k.* EXCLUDE (sale_seq), t.* EXCLUDE (seq) REPLACE (coalesce(avg_inter_sale_days, 0) AS avg_inter_sale_days),
           p.* EXCLUDE (seq, price_position, days_since_historical_low), g.* EXCLUDE (seq, gap_days),
           coalesce(COLUMNS(s.* EXCLUDE (seq)), 0)
    FROM known k
    JOIN {{point_in_time_price_stats}} t USING (seq)
    JOIN {{record_price_features}} p USING (seq)
    JOIN {{record_gap_features}} g USING (seq)
    LEFT JOIN sales s ON s.seq = sale_seq
)
SELECT * FROM features WHERE COLUMNS(* EXCLUDE (next_gap_days, next_discount)) IS NOT NULL
