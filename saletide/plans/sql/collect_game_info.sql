WITH games AS (
    SELECT lookup_id, query_name, game ->> 'appid' AS app_id,
           coalesce(nullif(game ->> 'title', ''), nullif(hit ->> 'title', ''), query_name) AS game_title,
           CASE WHEN json_type(game, '$.mature') = 'BOOLEAN' THEN (game ->> 'mature') = 'true' END AS mature,
           CASE WHEN json_type(game, '$.earlyAccess') = 'BOOLEAN'
                THEN (game ->> 'earlyAccess') = 'true' END AS early_access,
           try_cast(regexp_extract(game ->> 'releaseDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS release_date,
           coalesce(CASE WHEN json_type(game, '$.tags') = 'ARRAY'
                         THEN array_to_string(json_extract_string(game, '$.tags[*]'), ', ')
                         ELSE game ->> 'tags' END, '') AS tags
    FROM {{lookup_lists}} WHERE found
)
SELECT lookup_id, query_name, coalesce(app_id, game_title) AS game_key, * EXCLUDE (lookup_id, query_name)
FROM games WHERE NOT contains(tags, 'restricted')
