SELECT app_id, shop_id, count(*) AS n_sale_records, avg(inter_sale_days) AS avg_inter_sale_days,
       stddev_samp(inter_sale_days) AS std_inter_sale_days
FROM {{sale_records}} GROUP BY ALL
