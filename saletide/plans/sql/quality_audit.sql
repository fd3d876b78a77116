WITH staged AS (
    SELECT 'raw' AS stage, * FROM {{finite_history}} UNION ALL SELECT 'clean', * FROM {{clean_strict_history}}
)
SELECT stage, count(seq) AS n_rows, min(price) AS min_price, max(price) AS max_price,
       min(regular_price) AS min_regular_price, max(regular_price) AS max_regular_price,
       count(seq) FILTER (price > 80) AS price_above_80,
       count(seq) FILTER (regular_price > 80) AS regular_above_80,
       count(seq) FILTER (regular_price < price) AS regular_below_price,
       count(seq) FILTER (regular_price <> 0 AND sales_percentage
                          <> round_even((regular_price - price) / regular_price * 100, 0)) AS discount_mismatches,
       count(seq) FILTER (NOT regexp_full_match(app_id, '-?[0-9]+(\.[0-9]+)?')) AS non_numeric_ids,
       count(seq) FILTER (game_title IS NULL) AS null_titles
FROM (VALUES ('raw'), ('clean')) stages(stage) LEFT JOIN staged USING (stage)
GROUP BY stage
