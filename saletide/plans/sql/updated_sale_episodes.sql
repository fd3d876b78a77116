WITH everything AS (SELECT * FROM price_history UNION ALL BY NAME SELECT * FROM price_updates)
SELECT * FROM (WITH price_history AS (FROM everything) SELECT * FROM {{sale_episodes}})
