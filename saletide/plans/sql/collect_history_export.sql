WITH firsts AS (
    SELECT min(lookup_id) AS lookup_id FROM api_lookups JOIN {{pending_catalog_names}} USING (query_name) GROUP BY query_name
)
SELECT * EXCLUDE (game_key),
       CASE WHEN coalesce(sales_percentage, 0) = 0 THEN 0
            ELSE lead(record_date) OVER timeline - record_date END::INT AS sales_duration_days,
       coalesce(price = min(price) OVER (PARTITION BY game_key), false) AS is_historical_low
FROM {{collect_price_records}} JOIN firsts USING (lookup_id)
WINDOW timeline AS (PARTITION BY game_key, coalesce(shop_id, shop_name) ORDER BY record_date NULLS LAST, lookup_id, entry_no)
