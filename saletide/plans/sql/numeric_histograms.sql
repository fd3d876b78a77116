WITH kept AS (
    SELECT column_name, x, if(column_name LIKE '%price', 40, 50) AS bins
    FROM {{numeric_cells}} WHERE x IS NOT NULL AND column_name <> 'latest_prices_rows'
    QUALIFY bins = 50 OR x <= quantile_cont(x, 0.99) OVER (PARTITION BY column_name) + 1e-9
), bins AS (
    SELECT *, unnest(range(bins))::INT AS bin_no FROM (SELECT column_name, bins, min(x) AS lo, max(x) AS hi FROM kept GROUP BY ALL)
)
SELECT column_name, bin_no, lo + (hi - lo) * bin_no / b.bins AS bin_low, lo + (hi - lo) * (bin_no + 1) / b.bins AS bin_high,
       count(*) FILTER (bin_no = if(hi = lo, 0, least(b.bins - 1, floor(b.bins * (x - lo) / (hi - lo))))) AS n_values
FROM bins b JOIN kept USING (column_name)
GROUP BY column_name, bin_no, lo, hi, b.bins
