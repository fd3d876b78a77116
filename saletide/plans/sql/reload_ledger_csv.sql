WITH blanked AS (
    SELECT row_no, history_rows, latest_prices_rows, nullif(COLUMNS(* EXCLUDE (row_no, history_rows, latest_prices_rows)), '')
    FROM game_info
)
SELECT * REPLACE (
    if(regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001', try_cast(release_date AS DATE), NULL)
        AS release_date
)
FROM blanked
