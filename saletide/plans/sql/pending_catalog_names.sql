WITH names AS (
    SELECT regexp_replace(app_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS query_name
    FROM app_catalog WHERE NOT contains(app_name, '!')
    EXCEPT
    SELECT query_name FROM game_info
)
SELECT query_name, row_number() OVER (ORDER BY query_name) AS queue_no FROM names WHERE query_name <> ''
