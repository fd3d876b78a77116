SELECT lookup_id, query_name, fetch_status, count(entry_no) AS stored_records,
       min(record_date) AS first_price_record, max(record_date) AS latest_price_record, min(price) AS historical_low
FROM {{collect_status_ledger}} LEFT JOIN {{collect_price_records}} USING (lookup_id)
WHERE query_name NOT IN (SELECT query_name FROM game_info)
GROUP BY ALL
