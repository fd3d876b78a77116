WITH cells AS {{numeric_cells}}
SELECT a.table_name, a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_pairs,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.table_name = b.table_name AND a.row_id IS NOT DISTINCT FROM b.row_id
GROUP BY ALL
