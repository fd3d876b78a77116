WITH labelled AS (
    SELECT *, if(shop_id = '61', 'primary', 'other') AS shop_group
    FROM {{next_sale_record_labels}} JOIN {{series_records}} USING (seq, shop_id)
)
SELECT shop_group, count(seq) AS n_rows, count(days_until_next_sale) AS labelled_rows,
       count(seq) FILTER (sales_percentage > 0) AS on_sale_rows, n_rows - on_sale_rows AS off_sale_rows,
       count(seq) FILTER (days_until_next_sale = 0) AS zero_day_rows,
       count(seq) / nullif(sum(count(seq)) OVER (), 0) AS row_share,
       avg(days_until_next_sale) AS mean_days, avg(next_sale_pct) AS mean_pct
FROM (VALUES ('primary'), ('other')) shop_groups(shop_group) LEFT JOIN labelled USING (shop_group)
GROUP BY shop_group
