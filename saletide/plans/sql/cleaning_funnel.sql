WITH outcomes AS {{strict_outcomes}}
SELECT rule_no, rule_name,
       (SELECT count(*) FROM outcomes WHERE failed = rule_no) AS rows_removed,
       (SELECT count(*) FROM outcomes WHERE coalesce(failed, 9) > rule_no) AS rows_left
FROM (VALUES (1, 'missing_id'), (2, 'exact_duplicate'), (3, 'same_day'), (4, 'negative_price'),
             (5, 'above_regular'), (6, 'above_80'), (7, 'discount_range'), (8, 'not_usd')) rules(rule_no, rule_name)
