SELECT * EXCLUDE (failed) REPLACE (
    CASE WHEN regular_price = 0 THEN 0 ELSE round_even((regular_price - price) / regular_price * 100, 0) END
    AS sales_percentage)
FROM {{strict_outcomes}} WHERE failed IS NULL
