WITH arrived AS (SELECT * FROM {{finite_history}} UNION ALL BY NAME SELECT * FROM {{finite_updates}})
SELECT * EXCLUDE (seq, update_id, fetched_at),
       CASE WHEN count(update_id) OVER same_key = 0 THEN 'kept'
            WHEN count(seq) OVER same_key = 0 THEN 'inserted' ELSE 'updated' END AS change_type
FROM arrived
WHERE app_id IS NOT NULL AND shop_name IS NOT NULL AND record_date IS NOT NULL
WINDOW same_key AS (PARTITION BY app_id, shop_name, record_date)
QUALIFY row_number() OVER (same_key ORDER BY fetched_at DESC NULLS LAST, update_id DESC, seq DESC) = 1
