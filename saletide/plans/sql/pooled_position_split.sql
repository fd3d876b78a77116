SELECT seq, record_date, row_number() OVER (ORDER BY record_date, seq) AS row_position,
       if(row_position <= 4 * count(*) OVER () // 5, 'train', 'test') AS split_name
FROM {{pooled_feature_table}}
