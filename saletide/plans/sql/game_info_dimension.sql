SELECT regexp_replace(g.app_id, '\.0+$', '') AS app_id, game_title,
       try_cast(regexp_extract(release_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS release_date,
       if(lower(mature) IN ('true', '1', 'yes'), 1, 0) AS mature_flag,
       if(lower(early_access) IN ('true', '1', 'yes'), 1, 0) AS early_access_flag,
       len(list_filter(string_split(coalesce(tags, ''), ','), lambda t: regexp_matches(t, '[^\s\p{Z}]')))::INT AS tag_count
FROM game_info g WHERE g.app_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY regexp_replace(g.app_id, '\.0+$', '') ORDER BY row_no) = 1
