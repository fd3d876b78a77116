WITH days AS (SELECT * FROM {{daily_feature_table}} JOIN {{history_buckets}} USING (app_id) WHERE bucket IS NOT NULL),
means AS (
    SELECT bucket, greatest(1, round_even(avg(days_to_next_sale), 0))::INT AS offset_days,
           greatest(1, round_even(avg(target_duration_days), 0))::INT AS duration_days, avg(target_discount_pct) AS discount
    FROM days WHERE days_to_next_sale IS NOT NULL GROUP BY bucket HAVING count(*) >= 20
), games AS (
    SELECT app_id, game_title, bucket, greatest(max(grid_date), DATE '2026-04-01') AS anchor, unnest([1, 2, 3, 4, 5]) AS sale_number
    FROM days GROUP BY app_id, game_title, bucket
), sales AS (
    SELECT *, (sale_number - 1) * (offset_days + duration_days + 29) AS moved, anchor + moved + offset_days AS start_date
    FROM games JOIN means USING (bucket) JOIN {{discount_one_step_forecast}} USING (app_id)
)
SELECT app_id, sale_number, game_title, bucket, offset_days, strftime(start_date, '%d/%m/%Y') AS start_text,
       strftime(start_date + duration_days - 1, '%d/%m/%Y') AS end_text, duration_days,
       round_even(least(100, greatest(0, coalesce((discount + next_discount) / 2, discount))), 2) AS predicted_discount,
       round(greatest(0, 1 - offset_days / 365), 4) AS probability
FROM sales WHERE moved < 1095
