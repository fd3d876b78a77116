WITH shops AS (
    SELECT app_id, shop_id, coalesce(var_samp(discount), 0) AS discount_variance, count(*) AS n_weeks,
           count(*) OVER (PARTITION BY app_id) AS n_shops, sum(sum(n_records)) OVER (PARTITION BY app_id)::BIGINT AS game_records
    FROM {{weekly_shop_panel}} GROUP BY app_id, shop_id
), eligible AS (
    SELECT * FROM shops
    QUALIFY if(bool_or(n_shops >= 3 AND game_records >= 200) OVER (), n_shops >= 3 AND game_records >= 200,
               rank() OVER (ORDER BY game_records DESC, app_id) = 1 AND n_shops >= 2)
)
SELECT app_id, shop_id,
       row_number() OVER (PARTITION BY app_id ORDER BY round(discount_variance, 6) DESC, shop_id)::INT AS variance_rank,
       discount_variance, n_weeks, n_shops, game_records
FROM eligible QUALIFY variance_rank <= 3
