WITH predictions AS (
    SELECT app_id, next_gap_days AS gap, greatest(1, prev_gap_days) AS predicted, gap <= 7 AS positive,
           greatest(0, 1 - predicted / 7) AS score, abs(least(100, greatest(0, prev_discount)) - next_discount) AS miss
    FROM {{record_gap_features}} JOIN {{series_records}} USING (seq)
    WHERE prev_gap_days + prev_discount + next_gap_days + next_discount IS NOT NULL
), ranked AS (
    SELECT *, avg(positive::INT) OVER (PARTITION BY app_id ORDER BY score DESC) AS precision FROM predictions
)
SELECT app_id, count(*) AS n_rows, avg(abs(predicted - gap)) AS gap_mae, sqrt(avg((predicted - gap) ^ 2)) AS gap_rmse,
       1 - avg((predicted - gap) ^ 2) / nullif(var_pop(gap), 0) AS gap_r2, avg(miss) AS discount_mae,
       coalesce(2 * count_if(positive AND score >= 0.5) / nullif(count_if(positive) + count_if(score >= 0.5), 0), 0) AS window_f1,
       coalesce(avg(precision) FILTER (positive), 0) AS window_pr_auc
FROM ranked GROUP BY app_id
