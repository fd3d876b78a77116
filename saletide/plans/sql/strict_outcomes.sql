-- Each row with the number of the first strict cleaning rule that removes it; null if it survives.
WITH identified AS (
    SELECT h.* REPLACE (regexp_replace(coalesce(h.app_id, b.app_id), '\.0+$', '') AS app_id)
    FROM {{finite_history}} h LEFT JOIN {{backfill_app_ids}} b USING (seq)
), copies AS (
    SELECT *, seq > min(seq) OVER (PARTITION BY app_id, game_title, record_date, price, regular_price,
                                                sales_percentage, shop_id, shop_name, currency) AS is_copy
    FROM identified
)
SELECT * EXCLUDE (is_copy),
       CASE WHEN app_id IS NULL THEN 1
            WHEN is_copy THEN 2
            WHEN seq < max(seq) OVER (PARTITION BY app_id, record_date, shop_name, is_copy) THEN 3
            WHEN (price >= 0 AND regular_price >= 0) IS NOT TRUE THEN 4
            WHEN regular_price < price THEN 5
            WHEN price > 80 OR regular_price > 80 THEN 6
            WHEN (sales_percentage BETWEEN -100 AND 100) IS NOT TRUE THEN 7
            WHEN currency IS DISTINCT FROM 'USD' THEN 8 END AS failed
FROM copies
