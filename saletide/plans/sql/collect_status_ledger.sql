SELECT lookup_id, query_name, fetch_status,
       CASE WHEN starts_with(fetch_status, 'search_error_') THEN search_body
            WHEN starts_with(fetch_status, 'info_error_') THEN info_body
            WHEN starts_with(fetch_status, 'history_error_') THEN history_body END AS error_text,
       CASE WHEN found THEN if(history_status = 200, coalesce(len(history), 0), 0) END::INT AS history_rows,
       CASE WHEN found THEN if(prices_status = 200, coalesce(len(prices), 0), 0) END::INT AS latest_prices_rows
FROM {{lookup_lists}}
