SELECT game_title, count(*) AS n_records, count(DISTINCT app_id) AS n_app_ids,
       min(record_date) AS first_date, max(record_date) AS last_date
FROM {{clean_strict_history}}
WHERE game_title IN (
    SELECT game_title FROM game_info
    WHERE coalesce(year(try_cast(regexp_extract(release_date, '^\d{4}-\d\d-\d\d$') AS DATE)), 0) <= 2023
)
GROUP BY game_title HAVING count(*) >= 90
