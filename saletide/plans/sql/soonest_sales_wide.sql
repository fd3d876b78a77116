WITH games AS (
    SELECT app_id, game_title, list(strptime(start_text, '%d/%m/%Y')::DATE ORDER BY sale_number) AS starts,
           list(predicted_discount ORDER BY sale_number) AS discounts
    FROM {{mean_rollout_report}} GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY starts[1], app_id)::INT AS soon_rank, app_id, game_title,
       (starts[1] - DATE '2026-04-01')::INT AS sale_1_days, starts[1] AS sale_1_date, discounts[1] AS sale_1_pct,
       (starts[2] - DATE '2026-04-01')::INT AS sale_2_days, starts[2] AS sale_2_date, discounts[2] AS sale_2_pct,
       (starts[3] - DATE '2026-04-01')::INT AS sale_3_days, starts[3] AS sale_3_date, discounts[3] AS sale_3_pct
FROM games QUALIFY soon_rank <= 20
