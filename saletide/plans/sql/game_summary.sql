SELECT app_id, game_title, count(*) AS sale_count, min(record_date) AS first_sale, max(record_date) AS last_sale,
       avg(sales_percentage) AS avg_discount, row_number() OVER (ORDER BY count(*) DESC, app_id, game_title) AS size_rank
FROM {{clean_basic_history}} GROUP BY app_id, game_title
