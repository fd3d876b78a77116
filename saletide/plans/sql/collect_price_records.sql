WITH entries AS (
    SELECT lookup_id, (generate_subscripts(history, 1) - 1)::INT AS entry_no, unnest(history) AS e
    FROM {{lookup_lists}} WHERE history_status = 200
), numbers AS (
    SELECT *,
           list_transform(
               json_extract_string(e, ['$.deal.price.amount', '$.amount', '$.deal.regular.amount', '$.deal.regular',
                                       '$.regular.amount', '$.regular', '$.deal.cut', '$.cut']),
               lambda t: CASE WHEN isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END) AS n,
           list_transform(
               json_extract_string(e, ['$.timestamp', '$.time']),
               lambda t: CASE WHEN regexp_matches(t, ':\d\d(\.\d+)?(Z|[+-][\d:]+)$')
                              THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ)))
                              ELSE try_cast(t AS TIMESTAMP) END::DATE) AS days
    FROM entries
)
SELECT lookup_id, entry_no, game_key, app_id, game_title,
       coalesce(days[1], days[2]) AS record_date,
       coalesce(n[1], n[2]) AS price,
       coalesce(n[3], n[4], n[5], n[6]) AS regular_price,
       coalesce(n[7], n[8], CASE WHEN regular_price > 0
                                 THEN round_even((regular_price - price) / regular_price * 100, 2) END) AS sales_percentage,
       coalesce(e ->> '$.shop.id', e ->> 'shop_id') AS shop_id,
       coalesce(e ->> '$.shop.name', e ->> 'shop_name', '') AS shop_name,
       coalesce(e ->> '$.deal.price.currency', e ->> 'currency') AS currency
FROM numbers JOIN {{collect_game_info}} USING (lookup_id)
