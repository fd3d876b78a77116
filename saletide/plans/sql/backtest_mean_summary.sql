WITH sided AS (
    SELECT * EXCLUDE (side) REPLACE (side || app_id AS app_id, 3 * seq + instr('tpa', side) AS seq) FROM (
        SELECT r.*, unnest([if(lower(shop_name) = 'arcadune', if(record_date > cutoff_date, 't', 'p'), NULL),
                            if(record_date <= cutoff_date, 'a', NULL)]) AS side
        FROM {{clean_basic_history}} r JOIN {{game_date_split}} USING (app_id)
    ) WHERE side IS NOT NULL
), records AS (
    -- A letter before each id makes each side a game of its own: (p)rimary or (a)ll shops' training, and (t)est.
    WITH price_history AS (FROM sided) SELECT app_id[1] AS side, app_id[2:] AS game, * FROM {{record_feature_table}}
), days AS (
    WITH price_history AS (FROM sided) SELECT app_id[1] AS side, app_id[2:] AS game, * FROM {{daily_feature_table}}
), buckets AS (
    WITH price_history AS (SELECT * REPLACE ('Arcadune' AS shop_name) FROM sided)
    SELECT app_id[1] AS mode, app_id[2:] AS game, bucket FROM {{history_buckets}} WHERE mode <> 't'
), pools AS (
    SELECT mode, game, unnest(['two_stage', 'bucketed']) AS model_name, unnest([game, bucket]) AS pool FROM buckets
), daily_means AS (
    SELECT mode, model_name, pool, greatest(1, round_even(avg(days_to_next_sale), 0)) AS wait,
           greatest(1, round_even(avg(target_duration_days), 0)) AS duration,
           round_even(100 * least(100, greatest(0, avg(target_discount_pct))), 0) / 100 AS discount
    FROM days JOIN pools USING (game) WHERE side = 'p' AND days_to_next_sale IS NOT NULL
    GROUP BY ALL HAVING count(*) >= if(model_name = 'two_stage', 30, 20)
), record_means AS (
    SELECT side AS mode, game, greatest(1, round_even(avg(next_gap_days), 0)) AS wait,
           round_even(10 * least(100, greatest(0, avg(next_discount))), 0) / 10 AS discount
    FROM records WHERE side <> 't' GROUP BY ALL HAVING count(*) >= 5
), scored AS (
    SELECT mode, model_name, game, abs(wait - days_to_next_sale) AS days_miss,
           abs(discount - target_discount_pct) AS discount_miss, abs(duration - target_duration_days) AS duration_miss,
           days_to_next_sale IS NOT NULL AS positive, 1 - wait / 365 >= 0.5 AS flagged
    FROM days JOIN pools USING (game) JOIN daily_means USING (mode, model_name, pool) WHERE side = 't'
    UNION ALL
    SELECT mode, 'baseline', game, abs(wait - next_gap_days), abs(discount - next_discount), 0,
           next_gap_days <= 7, 1 - wait / 7 >= 0.5
    FROM records JOIN record_means USING (game) WHERE side = 't'
), games AS (
    -- All rows of a game have one score, so the average precision is the share of positives.
    SELECT if(mode = 'p', 'primary_only', 'all_shops') AS train_mode, model_name, game, avg(days_miss) AS days_mae,
           avg(discount_miss) AS discount_mae, avg(duration_miss) AS duration_mae,
           coalesce(2 * count_if(positive AND flagged) / nullif(count_if(positive) + count_if(flagged), 0), 0) AS window_f1,
           avg(positive::INT) AS window_pr_auc
    FROM scored GROUP BY ALL
), reported AS (
    SELECT train_mode, unnest(['baseline', 'two_stage', 'bucketed']) AS model_name
    FROM (VALUES ('primary_only'), ('all_shops')) modes(train_mode)
)
SELECT train_mode, model_name, count(game) AS games_evaluated, coalesce(avg(COLUMNS('_mae$|^window_')), 0)
FROM reported LEFT JOIN games USING (train_mode, model_name) GROUP BY train_mode, model_name
