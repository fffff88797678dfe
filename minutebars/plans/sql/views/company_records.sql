-- Each company's stored record, without a time, and its last update at every time.
SELECT * FROM stock_info
UNION ALL BY NAME
SELECT * EXCLUDE (update_id) FROM stock_info_updates
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, updated_at ORDER BY update_id DESC) = 1
