WITH winners AS (
    SELECT * EXCLUDE (fetched_at)
    FROM (SELECT * REPLACE (regexp_replace(app_id, '\.0+$', '') AS app_id) FROM {{finite_updates}} WHERE app_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY app_id, record_date, shop_name ORDER BY fetched_at DESC, update_id DESC) = 1
)
SELECT * REPLACE (
    CASE WHEN regular_price = 0 THEN 0 ELSE round_even((regular_price - price) / regular_price * 100, 0) END
    AS sales_percentage)
FROM winners
WHERE price BETWEEN 0 AND regular_price AND regular_price <= 80 AND sales_percentage BETWEEN -100 AND 100 AND currency = 'USD'
