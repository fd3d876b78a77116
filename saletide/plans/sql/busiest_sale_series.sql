SELECT row_number() OVER (ORDER BY count(*) DESC, app_id, shop_id)::INT AS busy_rank, app_id, shop_id,
       first(game_title ORDER BY record_date, seq) AS game_title, count(*) AS n_sales,
       min(record_date) AS first_sale, max(record_date) AS last_sale
FROM {{series_records}} WHERE sales_percentage > 0
GROUP BY app_id, shop_id HAVING count(*) >= 10 QUALIFY busy_rank <= 20
