WITH messages AS (
    SELECT DISTINCT * FROM price_updates WHERE epoch(fetched_at) < epoch(DATE '2026-06-24')
), everything AS (
    SELECT * FROM price_history
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(seq), 0) FROM price_history) + row_number() OVER (ORDER BY update_id) AS seq,
           * EXCLUDE (update_id, fetched_at)
    FROM messages
), labels AS (
    SELECT days_until_next_sale, next_sale_pct
    FROM (WITH price_history AS (FROM everything) SELECT * FROM {{pooled_feature_table}})
    WHERE shop_id = '61'
)
SELECT target, count(*) AS n_train, avg(label) AS label_mean, stddev_pop(label) AS label_std
FROM (UNPIVOT labels ON COLUMNS(*) INTO NAME target VALUE label)
GROUP BY target
