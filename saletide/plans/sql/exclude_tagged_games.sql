SELECT * FROM {{finite_history}} h
WHERE NOT EXISTS (
    SELECT 1 FROM game_info g
    WHERE contains(tags, 'restricted') AND regexp_replace(g.app_id, '\.0+$', '') = regexp_replace(h.app_id, '\.0+$', '')
)
