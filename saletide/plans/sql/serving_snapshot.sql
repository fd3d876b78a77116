WITH unfilled AS (SELECT *, min(record_date) OVER (PARTITION BY app_id) AS first_day FROM {{pooled_rows}}),
latest AS (
    SELECT app_id, arg_max(COLUMNS(* EXCLUDE (seq, app_id, record_date, shop_id, shop_name, days_until_next_sale, next_sale_pct)),
                           (record_date, seq))
    FROM unfilled WHERE lower(shop_name) = 'arcadune' GROUP BY app_id
), m AS (
    SELECT coalesce(median(COLUMNS(* EXCLUDE (seq, app_id, game_title, record_date, shop_id, shop_name))), 0)
    FROM {{pooled_feature_table}}
)
-- 1 April 2026 is day 91 of its year.
SELECT g.* EXCLUDE (first_day) REPLACE (
    4e0 AS month, 2e0 AS quarter, sin(2 * pi() * 91 / 365) AS sin_doy, cos(2 * pi() * 91 / 365) AS cos_doy,
    sin(4 * pi() * 91 / 365) AS sin_doy2, cos(4 * pi() * 91 / 365) AS cos_doy2,
    265e0 AS days_to_winter_sale, 347e0 AS days_to_spring_sale, 87e0 AS days_to_summer_sale,
    239e0 AS days_to_autumn_sale, 297e0 AS days_to_lunar_new_year, 87e0 AS days_to_nearest_event,
    (DATE '2026-04-01' - first_day)::DOUBLE AS days_since_first_record,
    coalesce(g.days_since_last_sale, m.days_since_last_sale) AS days_since_last_sale,
    coalesce(g.last_sale_pct, m.last_sale_pct) AS last_sale_pct,
    coalesce(g.inter_sale_days, m.inter_sale_days) AS inter_sale_days,
    coalesce(g.avg_inter_sale_days, m.avg_inter_sale_days) AS avg_inter_sale_days,
    coalesce(g.std_inter_sale_days, m.std_inter_sale_days) AS std_inter_sale_days,
    coalesce(g.sale_pct_lag1, m.sale_pct_lag1) AS sale_pct_lag1,
    coalesce(g.sale_pct_lag2, m.sale_pct_lag2) AS sale_pct_lag2,
    coalesce(g.sale_pct_lag3, m.sale_pct_lag3) AS sale_pct_lag3,
    coalesce(g.game_age_days, m.game_age_days) AS game_age_days,
    coalesce(g.days_tracked, m.days_tracked) AS days_tracked,
    coalesce(g.historical_low, m.historical_low) AS historical_low,
    coalesce(g.mature, m.mature) AS mature,
    coalesce(g.early_access, m.early_access) AS early_access)
FROM latest g, m
