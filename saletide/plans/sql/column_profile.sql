WITH history AS {{finite_history}},
texts AS (
    UNPIVOT (SELECT 'price_history' AS table_name, coalesce(list(COLUMNS(* EXCLUDE (seq))::VARCHAR), []) FROM history)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE items
), ledger_texts AS (
    UNPIVOT (SELECT 'game_info' AS table_name, coalesce(list(COLUMNS(* EXCLUDE (row_no))::VARCHAR), []) FROM game_info)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE items
), counted AS (
    SELECT table_name, column_name, len(items) AS n_rows, len(items) - coalesce(list_count(items), 0) AS null_count,
           column_name IN ('record_date', 'price', 'regular_price', 'sales_percentage',
                           'history_rows', 'latest_prices_rows') AS is_typed,
           list_sort(list_distinct(list_transform(items, lambda t: if(is_typed AND t = '-0.0', '0.0', t)))) AS known
    FROM (SELECT * FROM texts UNION ALL SELECT * FROM ledger_texts)
)
SELECT table_name, column_name, null_count, 100 * null_count / nullif(n_rows, 0) AS null_pct,
       len(known) AS distinct_count, len(known) + if(null_count > 0, 1, 0) AS distinct_with_null,
       row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_name)::INT AS missing_rank,
       CASE WHEN NOT is_typed AND distinct_with_null <= 20 THEN known END AS few_values
FROM counted
