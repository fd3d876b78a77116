-- Every cell of the numeric columns, plus an empty one per column so that no column is ever absent.
WITH history AS (SELECT * FROM {{finite_history}} UNION ALL BY NAME SELECT NULL::BIGINT AS seq),
ledger AS (SELECT * FROM game_info UNION ALL BY NAME SELECT NULL::BIGINT AS row_no)
SELECT 'price_history' AS table_name, seq AS row_id, unnest(['price', 'regular_price', 'sales_percentage']) AS column_name,
       unnest([price, regular_price, sales_percentage]) AS x
FROM history
UNION ALL
SELECT 'game_info', row_no, unnest(['history_rows', 'latest_prices_rows']), unnest([history_rows, latest_prices_rows])
FROM ledger
