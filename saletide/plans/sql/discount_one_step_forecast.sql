-- Price enters through its part that the previous discount doesn't explain, so two simple regressions suffice.
WITH days AS (
    SELECT app_id, grid_date, price, discount_percentage AS y,
           lag(discount_percentage) OVER game AS d, lag(price) OVER game AS p
    FROM {{daily_feature_table}} WINDOW game AS (PARTITION BY app_id ORDER BY grid_date)
), partial AS (
    SELECT *, p - regr_intercept(p, d) OVER game - regr_slope(p, d) OVER game * d AS own_p,
           price - regr_intercept(p, d) OVER game - regr_slope(p, d) OVER game * y AS own_price
    FROM days WINDOW game AS (PARTITION BY app_id)
)
SELECT app_id, count(*) AS n_days,
       CASE WHEN count(DISTINCT d) > 1 AND count(DISTINCT p) > 1
            THEN regr_intercept(y, d) + regr_slope(y, d) * arg_max(y, grid_date)
                 + if(corr(d, p) ^ 2 > 0.999999, 0, sum(y * own_p) / sum(own_p * own_p) * arg_max(own_price, grid_date))
       END AS next_discount
FROM partial GROUP BY app_id
