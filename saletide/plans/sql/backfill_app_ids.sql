SELECT seq, game_title, arg_max(appid, entry_no)::VARCHAR AS app_id
FROM (SELECT seq, game_title FROM price_history WHERE app_id IS NULL)
LEFT JOIN (SELECT * FROM app_catalog WHERE appid IS NOT NULL)
       ON upper(replace(lower(app_name), 'ß', 'ss')) = upper(replace(lower(game_title), 'ß', 'ss'))
GROUP BY seq, game_title
