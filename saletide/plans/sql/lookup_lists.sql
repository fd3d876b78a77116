-- Each lookup with the lists in its four bodies and its status.
WITH bodies AS (
    SELECT lookup_id, part, CASE WHEN json_valid(body) THEN body::JSON END AS j
    FROM (UNPIVOT (SELECT lookup_id, search_body, info_body, history_body, prices_body FROM api_lookups)
          ON search_body, info_body, history_body, prices_body INTO NAME part VALUE body)
), lists AS (
    SELECT lookup_id, part, j,
           CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
                WHEN json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data[*]')
                WHEN json_type(j, '$.data') = 'OBJECT' THEN [json_extract(j, '$.data')]
                WHEN json_type(j, '$.results') = 'ARRAY' THEN json_extract(j, '$.results[*]')
                WHEN json_type(j, '$.history') = 'ARRAY' THEN json_extract(j, '$.history[*]') END AS items,
           CASE WHEN json_type(items[1]) = 'OBJECT' AND len(json_keys(items[1])) > 0 THEN items[1] END AS head
    FROM bodies
), wide AS (
    SELECT lookup_id,
           any_value(head) FILTER (part = 'search_body') AS hit,
           any_value(coalesce(head, j)) FILTER (part = 'info_body') AS game,
           any_value(items) FILTER (part = 'history_body') AS history,
           any_value(items) FILTER (part = 'prices_body') AS prices
    FROM lists GROUP BY lookup_id
)
SELECT *,
       CASE WHEN search_status <> 200 THEN 'search_error_' || search_status
            WHEN hit IS NULL THEN 'no_search_result'
            WHEN coalesce(hit ->> 'id', '') = '' THEN 'missing_game_id'
            WHEN info_status IS DISTINCT FROM 200 THEN 'info_error_' || coalesce(info_status::VARCHAR, 'none')
            WHEN history_status IS DISTINCT FROM 200 THEN 'history_error_' || coalesce(history_status::VARCHAR, 'none')
            ELSE 'ok' END AS fetch_status,
       fetch_status = 'ok' OR starts_with(fetch_status, 'history_error_') AS found
FROM api_lookups LEFT JOIN wide USING (lookup_id)
