SELECT * FROM {{finite_history}}
WHERE currency = 'USD' AND app_id IS NOT NULL AND game_title IS NOT NULL AND record_date IS NOT NULL
