WITH unfilled AS {{pooled_rows}}
SELECT seq, app_id, game_title, record_date, shop_id, shop_name,
       coalesce(
           COLUMNS(* EXCLUDE (seq, app_id, game_title, record_date, shop_id, shop_name, days_until_next_sale, next_sale_pct)),
           median(COLUMNS(* EXCLUDE (seq, app_id, game_title, record_date, shop_id, shop_name, days_until_next_sale, next_sale_pct)))
               OVER ()),
       days_until_next_sale, next_sale_pct
FROM unfilled QUALIFY days_until_next_sale IS NOT NULL
